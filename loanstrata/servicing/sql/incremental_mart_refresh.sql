-- uses: credit_summary on bronze_upsert
SELECT * FROM credit_summary_on_bronze_upsert
