SELECT *, 'kept' AS origin FROM payment_history ANTI JOIN valid_changes USING (payment_id)
UNION ALL
SELECT *, 'updated' FROM valid_changes SEMI JOIN payment_history USING (payment_id)
UNION ALL
SELECT *, 'inserted' FROM valid_changes ANTI JOIN payment_history USING (payment_id)
