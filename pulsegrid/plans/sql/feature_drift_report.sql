-- The distance between each input's training and test values.
-- needs: numeric_inputs categorical_inputs
WITH counts AS (
    SELECT horizon, feature, kind, number, category, coalesce(number::VARCHAR, category) IS NOT NULL AS known,
           count(*) FILTER (split = 'train') AS train, count(*) FILTER (split = 'test') AS test
    FROM (
        SELECT horizon, feature, 'numeric' AS kind, split, round(x, 9) AS number, NULL AS category
        FROM numeric_inputs
        UNION ALL
        SELECT unnest([6, 12, 24]), feature, 'categorical', split, NULL, x FROM categorical_inputs
    )
    GROUP BY ALL
), gaps AS (
    SELECT *, nullif(sum(train) OVER input, 0) AS all_train, nullif(sum(test) OVER input, 0) AS all_test,
           if(kind = 'numeric',
              sum(train) OVER so_far / all_train - sum(test) OVER so_far / all_test,
              train / all_train - test / all_test) AS gap,
           train > 0 OR coalesce(number BETWEEN min(number) FILTER (train > 0) OVER input
                                            AND max(number) FILTER (train > 0) OVER input, false) AS seen
    FROM counts
    WINDOW input AS (PARTITION BY horizon, feature, known), so_far AS (input ORDER BY number)
)
SELECT horizon, feature, kind,
       sum(if(known, train, 0))::BIGINT AS n_train, sum(if(known, test, 0))::BIGINT AS n_test,
       1 - n_train / nullif(sum(train), 0) AS missing_train, 1 - n_test / nullif(sum(test), 0) AS missing_test,
       if(kind = 'numeric', max(abs(gap)) FILTER (known), sum(abs(gap)) FILTER (known) / 2) AS drift,
       sum(if(known AND NOT seen, test, 0))::BIGINT AS n_unseen
FROM gaps
GROUP BY horizon, feature, kind
