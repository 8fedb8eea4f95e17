"""The vocabulary and the spam model in DuckDB SQL."""

from tallycast.plans.common_sql import split

_LABELLED_MESSAGES = "SELECT * FROM messages WHERE spam_label IN ('ham', 'spam')"
_TERM = r"unnest(regexp_extract_all(lower(message), '[\pL\pN_]{2,}')) AS term"

SPLIT_MESSAGES = split(_LABELLED_MESSAGES, "message_id", test_tenths=3)

MESSAGE_VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS n_occurrences,
       count(DISTINCT message_id) AS n_messages
FROM (SELECT message_id, {_TERM} FROM ({_LABELLED_MESSAGES})) GROUP BY term"""

MESSAGE_TERM_COUNTS = f"""
SELECT message_id, term, term_index, count(*) AS term_count
FROM (SELECT message_id, {_TERM} FROM messages) JOIN ({MESSAGE_VOCABULARY}) USING (term)
GROUP BY ALL"""

_PRIORS = f"""
SELECT spam_label AS class_name, ln(count(*) / sum(count(*)) OVER ()) AS log_prior
FROM ({SPLIT_MESSAGES}) WHERE NOT is_test GROUP BY spam_label QUALIFY count(*) OVER () = 2"""

SPAM_TERM_MODEL = f"""
WITH seen AS (
    SELECT spam_label AS class_name, term, count(*) AS n
    FROM (SELECT spam_label, {_TERM} FROM ({SPLIT_MESSAGES}) WHERE NOT is_test) GROUP BY ALL
)
SELECT class_name, term, coalesce(n, 0) AS term_count,
       ln((term_count + 1) / sum(term_count + 1) OVER (PARTITION BY class_name)) AS log_prob,
       log_prior
FROM ({_PRIORS}) JOIN ({MESSAGE_VOCABULARY}) ON true LEFT JOIN seen USING (class_name, term)"""

SCORED_MESSAGES = f"""
WITH evidence AS (
    SELECT message_id, class_name, count(*) AS n, fsum(log_prob) AS total
    FROM (SELECT message_id, {_TERM} FROM messages) JOIN ({SPAM_TERM_MODEL}) USING (term)
    GROUP BY ALL
)
SELECT message_id, coalesce(max(n), 0) AS n_known,
       max(log_prior + coalesce(total, 0)) FILTER (class_name = 'ham') AS ham_score,
       max(log_prior + coalesce(total, 0)) FILTER (class_name = 'spam') AS spam_score,
       if(spam_score > ham_score, 'spam', 'ham') AS predicted_label
FROM messages JOIN ({_PRIORS}) ON true LEFT JOIN evidence USING (message_id, class_name)
GROUP BY message_id"""

SPAM_CLASSIFY_NEW = f"""
SELECT * FROM ({SCORED_MESSAGES})
WHERE message_id IN (SELECT message_id FROM messages WHERE spam_label IS NULL)"""

TEST_PREDICTIONS = f"""
SELECT spam_label AS actual, predicted_label AS predicted
FROM ({SPLIT_MESSAGES}) JOIN ({SCORED_MESSAGES}) USING (message_id) WHERE is_test"""

SPAM_CONFUSION_MATRIX = f"""
SELECT cell.actual, cell.predicted,
       count(*) FILTER (seen.actual = cell.actual AND seen.predicted = cell.predicted) AS n_rows
FROM (VALUES ('ham', 'ham'), ('ham', 'spam'), ('spam', 'ham'), ('spam', 'spam'))
     cell (actual, predicted), ({TEST_PREDICTIONS}) seen
GROUP BY ALL"""
