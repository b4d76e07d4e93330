WITH RECURSIVE visits AS (SELECT DISTINCT serial_number, vault_id FROM drive_rows WHERE vault_id IS NOT NULL),
links AS (SELECT DISTINCT a.vault_id AS here, b.vault_id AS there FROM visits a JOIN visits b USING (serial_number)),
reach AS (
    SELECT here, there FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON reach.there = links.here
),
members AS (SELECT here AS vault_id, min(there) AS group_id, count(*) AS group_vaults FROM reach GROUP BY 1)
SELECT members.*, group_drives
FROM members
JOIN (
    SELECT group_id, count(DISTINCT serial_number) AS group_drives FROM members JOIN visits USING (vault_id) GROUP BY 1
) USING (group_id)
