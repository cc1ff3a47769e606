SELECT *
FROM (
    VALUES ('micro', 0, 10), ('small', 10, 50), ('medium', 50, 200), ('large', 200, 1000),
           ('whale', 1000, 10000000000)
) AS buckets(amount_bucket, low, high)
