-- The card files that the loader takes.
SELECT *
FROM membership_cards
WHERE regexp_full_match(path, 'memberships/[^/]+/[^/._][^/]*\.png') AND octet_length(content) > 0
