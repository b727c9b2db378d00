-- Columns of the landed listings, as the file has them, against the nine-column listing schema.
WITH declared(name, type) AS (VALUES
    ('current_club', 'string'), ('player_name', 'string'), ('position', 'string'), ('age', 'bigint'), ('nation', 'string'),
    ('id', 'string'), ('market_value_euro', 'bigint'), ('contract_end_date', 'date'), ('transfer_status', 'string')
), landed AS (
    SELECT column_name AS name, CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
                                     WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(column_type) END AS type
    FROM (DESCRIBE transfer_listings)
)
SELECT coalesce(d.name, l.name) AS column_name,
       CASE WHEN l.name IS NULL THEN 'missing' WHEN d.name IS NULL THEN 'extra' ELSE 'mistyped' END AS problem,
       d.type AS expected_type, l.type AS actual_type
FROM declared d FULL JOIN landed l ON d.name = l.name
WHERE d.type IS DISTINCT FROM l.type
