SELECT id AS card_id, number, credit, expiration FROM prepaid_cards
WHERE expiration < DATE '2026-01-01' AND credit > 0
