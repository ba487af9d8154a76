WITH RECURSIVE contacts AS (
    SELECT
        username,
        'email' AS kind,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS contact
    FROM account_sales
    UNION
    SELECT username, 'cell', regexp_replace(cell, '[^0-9]', '', 'g') FROM account_sales
),
reachable (username, other) AS (
    SELECT username, username FROM contacts
    UNION
    SELECT reachable.username, theirs.username
    FROM reachable
    JOIN contacts AS own ON own.username = reachable.other AND own.contact <> ''
    JOIN contacts AS theirs ON theirs.kind = own.kind AND theirs.contact = own.contact
)
SELECT username, min(other) AS group_name, count(*) AS group_size FROM reachable GROUP BY username
