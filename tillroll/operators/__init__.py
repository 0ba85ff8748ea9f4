"""DataFrame-in, DataFrame-out steps: split, repair, items, imputation, quality, merges, rules, reports."""
