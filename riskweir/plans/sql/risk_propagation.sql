WITH RECURSIVE transfers AS (${bank_transfers}),
shares AS (
    SELECT iban_hash AS payer, counterparty_iban_hash AS payee,
           sum(amount_gbp) / sum(sum(amount_gbp)) OVER (PARTITION BY iban_hash) AS share
    FROM transfers
    GROUP BY 1, 2
), nodes AS (
    SELECT iban_hash, bool_or(is_fraud) AS is_seed,
           CASE WHEN is_seed THEN 1 / sum(is_seed::INT) OVER () ELSE 0 END AS seed_share
    FROM (SELECT counterparty_iban_hash AS iban_hash, is_fraud FROM transfers UNION SELECT iban_hash, false FROM transfers)
    GROUP BY 1
), steps AS (
    SELECT 0 AS step, iban_hash, is_seed, seed_share AS exposure FROM nodes
    UNION ALL
    SELECT max(step) + 1, target, is_seed, sum(received) + seed_share * (1 - sum(sum(received)) OVER ())
    FROM (
        SELECT step, unnest([iban_hash, payee]) AS target, unnest([0, 0.85 * exposure * share]) AS received
        FROM steps LEFT JOIN shares ON payer = iban_hash
        WHERE step < 20
    ) JOIN nodes ON nodes.iban_hash = target
    GROUP BY target, is_seed, seed_share
)
SELECT iban_hash, is_seed, exposure FROM steps WHERE step = 20
