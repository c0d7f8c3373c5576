WITH fractions AS (
    SELECT avg((COLUMNS(* EXCLUDE (posting_id)) IS NULL)::INT) FROM clean_jobs
)
SELECT * FROM fractions UNPIVOT INCLUDE NULLS (null_fraction FOR column_name IN (COLUMNS(*)))
