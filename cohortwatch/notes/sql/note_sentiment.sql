-- uses: document_words
WITH bare AS (
    SELECT
        student_id,
        list_filter(
            list_transform(words, lambda w: regexp_replace(lower(w), '^[[:punct:]]+|[[:punct:]]+$', '', 'g')),
            lambda w: length(w) >= 2
        ) AS kept
    FROM document_words
),
placed AS (
    SELECT student_id, place, kind, weight
    FROM (SELECT student_id, unnest(kept) AS term, unnest(range(len(kept))) AS place FROM bare)
    LEFT JOIN sentiment_lexicon USING (term)
),
scored AS (
    SELECT
        student_id,
        CASE WHEN kind = 'valence' THEN
            (weight + sign(weight) * coalesce(sum(weight) FILTER (kind = 'booster') OVER three, 0))
            * coalesce(product(weight) FILTER (kind = 'negator') OVER three, 1)
        ELSE 0 END AS score
    FROM placed
    WINDOW three AS (PARTITION BY student_id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
totals AS (
    SELECT
        student_id,
        coalesce(sum(score), 0) AS s,
        coalesce(sum(score + 1) FILTER (score > 0), 0) AS p,
        coalesce(sum(1 - score) FILTER (score < 0), 0) AS g,
        count(*) FILTER (score = 0) AS z
    FROM document_words LEFT JOIN scored USING (student_id)
    GROUP BY student_id
)
SELECT
    student_id,
    s / sqrt(s * s + 15) AS sent_compound,
    p / greatest(p + g + z, 1) AS sent_pos,
    g / greatest(p + g + z, 1) AS sent_neg,
    z / greatest(p + g + z, 1) AS sent_neu,
    sent_neg / (sent_pos + 1e-6) AS sent_neg_pos_ratio
FROM totals
