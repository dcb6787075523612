-- Every text that counts as a narrative, with its cleaned wording.
SELECT raw, trim(regexp_replace(regexp_replace(regexp_replace(
    lower(raw), '\{\$[^}]*\}', ' moneyamt ', 'g'), 'xx+', ' ', 'g'), '[^a-z]+', ' ', 'g')) AS clean
FROM (SELECT narrative AS raw FROM complaints UNION SELECT narrative FROM complaint_updates)
WHERE regexp_matches(raw, '[^\pZ\x09-\x0d\x1c-\x1f\x85]')
