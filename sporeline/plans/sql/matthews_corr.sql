WITH {{labelled_predictions}},
c AS (SELECT model_type, label, prediction, count(*)::DOUBLE AS n FROM lp WHERE prediction IS NOT NULL GROUP BY ALL),
classes AS (SELECT DISTINCT model_type, label AS k FROM c UNION SELECT DISTINCT model_type, prediction FROM c),
s AS (SELECT cl.model_type, cl.k,
             coalesce((SELECT sum(n) FROM c WHERE c.model_type = cl.model_type AND c.label = cl.k AND c.prediction = cl.k), 0) AS tp,
             coalesce((SELECT sum(n) FROM c WHERE c.model_type = cl.model_type AND c.prediction = cl.k), 0) AS pk,
             coalesce((SELECT sum(n) FROM c WHERE c.model_type = cl.model_type AND c.label = cl.k), 0) AS tk
      FROM classes cl),
a AS (SELECT model_type, sum(tk) AS s, sum(tp) AS c, sum(pk * tk) AS pt, sum(pk * pk) AS pp, sum(tk * tk) AS tt
      FROM s GROUP BY model_type)
SELECT model_type,
       CASE WHEN (s * s - pp) * (s * s - tt) = 0 THEN 0.0
            ELSE (c * s - pt) / sqrt((s * s - pp) * (s * s - tt)) END AS mcc
FROM a
