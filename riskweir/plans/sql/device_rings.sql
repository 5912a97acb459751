WITH RECURSIVE silver AS (${current_payments}),
users AS (SELECT DISTINCT account_id_hash, device_id FROM silver WHERE device_id <> ''),
links AS (SELECT DISTINCT a.account_id_hash AS one, b.account_id_hash AS other FROM users a JOIN users b USING (device_id)),
reach AS (FROM links UNION SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one),
members AS (SELECT one AS account_id_hash, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY 1),
sars AS (SELECT account_id_hash, count(*) FILTER (risk_label = 'SAR_ELIGIBLE') AS own_sars FROM silver GROUP BY 1)
SELECT members.*, (sum(own_sars) OVER (PARTITION BY ring_id))::BIGINT AS ring_sar_count
FROM members JOIN sars USING (account_id_hash)
WHERE ring_size >= 2
