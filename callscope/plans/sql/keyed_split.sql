SELECT contact_id, CAST(CAST('0x' || substr(md5('42:' || CAST(contact_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 AS INTEGER) AS bucket, CASE WHEN CAST(CAST('0x' || substr(md5('42:' || CAST(contact_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 AS INTEGER) < 7000 THEN 'train' ELSE 'test' END AS split FROM (SELECT DISTINCT contact_id FROM contacts)
