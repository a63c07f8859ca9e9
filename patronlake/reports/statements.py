"""The four business questions as Spark SQL over ``customers``, for analysts to run or adapt.

Each query returns an ``answer`` column; the campaign list also returns ``customer_id``.
"""

CARD_REVENUE = (
    "SELECT round(sum(revenue)) AS answer FROM customers WHERE cc_payments = 1"
)

FEMALE_BUYERS_CARD_SHARE = """
SELECT round(try_divide(100D * count_if(cc_payments = 1), count(*)), 2) AS answer
FROM customers WHERE female_items > 0"""

DEVICE_AVERAGE_REVENUE = """
SELECT round(avg(revenue), 2) AS answer
FROM customers WHERE desktop_orders > 0 OR android_orders > 0 OR ios_orders > 0"""

# A global ranking would shuffle all buyers into one partition. Instead, a histogram of spend finds
# the buckets that can make the list. As a single spend value may fill a whole bucket, their rows
# are range-partitioned on sampled boundaries, and each range is ranked independently.
MENSWEAR_CAMPAIGN_LIST = """
WITH buyers AS (
    SELECT customer_id, round(try_divide(revenue, items), 2) AS answer,
           int(least(greatest(signum(answer) * log1p(abs(answer)), -720), 720) * 16) AS band
    FROM customers WHERE male_items > 0),
bands AS (
    SELECT band, sum(count(*)) OVER (ORDER BY band DESC) AS so_far,
           sum(count(*)) OVER () DIV 10 AS length
    FROM buyers GROUP BY band),
cut AS (SELECT max(struct(band, length)) AS cut FROM bands WHERE so_far >= length),
best AS (
    SELECT customer_id, answer, count(*) AS copies,
           struct(answer IS NULL, -answer, customer_id IS NULL, customer_id) AS place
    FROM buyers WHERE band >= (SELECT cut FROM cut).band GROUP BY customer_id, answer),
splitters AS (
    SELECT collect_list(place) AS places
    FROM (SELECT place FROM best ORDER BY xxhash64(place), place LIMIT 255)),
placed AS (
    SELECT customer_id, answer, copies, place,
           size(filter(places, splitter -> splitter < place)) AS stretch
    FROM (SELECT *, (SELECT places FROM splitters) AS places FROM best)),
stretches AS (
    SELECT stretch, sum(sum(copies)) OVER (ORDER BY stretch) - sum(copies) AS earlier
    FROM placed GROUP BY stretch),
numbered AS (
    SELECT /*+ BROADCAST(stretches) */ customer_id, answer, copies,
           earlier + sum(copies) OVER (PARTITION BY stretch ORDER BY place) - copies AS ahead
    FROM placed JOIN stretches USING (stretch)),
listed AS (
    SELECT customer_id, answer, least(copies, (SELECT cut FROM cut).length - ahead) AS entries
    FROM numbered)
SELECT customer_id, answer
FROM (SELECT * FROM listed WHERE entries > 0)
LATERAL VIEW explode(sequence(1L, entries)) AS entry"""

QUESTIONS = {
    "q1": CARD_REVENUE,
    "q2": FEMALE_BUYERS_CARD_SHARE,
    "q3": DEVICE_AVERAGE_REVENUE,
    "q4": MENSWEAR_CAMPAIGN_LIST,
}
