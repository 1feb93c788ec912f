"""DataFrame building blocks: cleansing, profiling, quantiles, RFM scoring, constraints, reports."""
