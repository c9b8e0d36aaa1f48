"""DataFrame -> DataFrame building blocks of the jobs.

cleaning     -- cleaning and validation of the raw exports
snapshots    -- latest scrape per listing, deduplication, value changes
quantiles    -- exact (two-level running counts) and sketch quantiles
ranking      -- top-k per group and ranking of every row in large groups
pricing      -- price tiers and value for money
seasons      -- monthly counts and the peak / off-peak rules
revenue      -- booked-night revenue per listing and host, correlation
sentiment    -- lexicon polarity and labels of review text
runs         -- runs of consecutive booked nights
components   -- connected components through shared groups
sketches     -- HyperLogLog distinct counts, Misra-Gries heavy hitters
model        -- learned review sentiment (Spark ML)
joins, audit -- null-safe joins, multiset comparison of tables
"""
