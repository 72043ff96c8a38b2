"""prodlens: product analytics on Spark.

From a user table and a raw product event log it computes cleaned data, quality reports,
funnels, retention and cohort tables, KPIs, A/B test results with subgroup checks, rule-based and
k-means segments, assistant cost and ROI, and ranked recommendations backed by evidence.
"""
