-- The export reads back as the loader would read it.
SELECT * FROM bronze_refunds
