-- Registered addresses with owner, name and a text key in address order:
-- '4' + three-digit octets for IPv4, '6' + four-digit hex groups (after
-- expanding '::') for IPv6.  Stored addresses are canonical.
SELECT
    a.server_address_id,
    a.server_id,
    a.address,
    s.owner_id,
    s.dns_name,
    CASE
        WHEN a.address LIKE '%:%' THEN '6' || array_to_string(list_transform(
            CASE
                WHEN a.address LIKE '%::%' THEN list_concat(list_concat(
                    CASE WHEN split_part(a.address, '::', 1) = '' THEN []::VARCHAR[]
                         ELSE string_split(split_part(a.address, '::', 1), ':') END,
                    list_transform(range(8
                        - CASE WHEN split_part(a.address, '::', 1) = '' THEN 0
                               ELSE len(string_split(split_part(a.address, '::', 1), ':')) END
                        - CASE WHEN split_part(a.address, '::', 2) = '' THEN 0
                               ELSE len(string_split(split_part(a.address, '::', 2), ':')) END),
                        lambda x: '0')),
                    CASE WHEN split_part(a.address, '::', 2) = '' THEN []::VARCHAR[]
                         ELSE string_split(split_part(a.address, '::', 2), ':') END)
                ELSE string_split(a.address, ':')
            END, lambda g: lpad(g, 4, '0')), '')
        ELSE '4' || array_to_string(list_transform(string_split(a.address, '.'), lambda o: lpad(o, 3, '0')), '')
    END AS address_key
FROM server_addresses a
JOIN monitored_servers s ON s.server_id = a.server_id
