-- Class counts and the weight that balances the positive class.
SELECT count(*) FILTER (WHERE TARGET = 0) AS n_neg, count(*) FILTER (WHERE TARGET = 1) AS n_pos,
  count(*) FILTER (WHERE TARGET = 0) / nullif(count(*) FILTER (WHERE TARGET = 1), 0) AS positive_weight,
  count(*) FILTER (WHERE TARGET = 1) / nullif(count(*) FILTER (WHERE TARGET = 0), 0) AS imbalance_ratio
FROM application_train
