-- The sine network, unrolled hour by hour. Weight k is sin(k) / 100 on inputs, else sin(k) / 2.
-- needs: vital_sequences
WITH RECURSIVE states AS (
    SELECT icustay_id, vitals, 0 AS step, [0, 0, 0, 0, 0]::DOUBLE[] AS c, c AS h FROM vital_sequences
    UNION ALL
    SELECT icustay_id, vitals, step + 1, memory,
           [tanh(memory[j]) / (1 + exp(-z[15 + j])) FOR j IN range(1, 6)]
    FROM (
        SELECT *, [c[j] / (1 + exp(-z[5 + j])) + tanh(z[10 + j]) / (1 + exp(-z[j]))
                   FOR j IN range(1, 6)] AS memory
        FROM (
            SELECT *, [list_sum([vitals[step + 1][i] * sin(6 * g + i) / 100 FOR i IN range(1, 7)])
                       + list_sum([h[i] * sin(120 + 5 * g + i) / 2 FOR i IN range(1, 6)])
                       + (sin(221 + g) + sin(241 + g)) / 2 FOR g IN range(20)] AS z
            FROM states
            WHERE step < 7
        )
    )
)
SELECT icustay_id,
       1 / (1 + exp(-list_sum([h[j] * sin(260 + j) / 2 FOR j IN range(1, 6)]))) AS probability,
       (probability >= 0.5)::INTEGER AS prediction
FROM states
WHERE step = 7
