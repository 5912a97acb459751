WITH RECURSIVE links AS (
    SELECT iban_hash AS payer, counterparty_iban_hash AS payee, amount_gbp FROM (${bank_transfers}) WHERE amount_gbp >= 5000
), reach AS (
    SELECT payer, payee FROM links
    UNION
    SELECT reach.payer, links.payee FROM reach JOIN links ON reach.payee = links.payer
), members AS (
    SELECT payer AS iban_hash, min(payee) AS group_id, count(*) AS group_size
    FROM (FROM reach INTERSECT SELECT payee, payer FROM reach)
    GROUP BY 1
), inside AS (
    SELECT a.group_id, count(*) AS internal_count, sum(amount_gbp) AS internal_amount_gbp
    FROM links JOIN members a ON a.iban_hash = payer JOIN members b ON b.iban_hash = payee AND b.group_id = a.group_id
    GROUP BY 1
)
SELECT * FROM members JOIN inside USING (group_id)
