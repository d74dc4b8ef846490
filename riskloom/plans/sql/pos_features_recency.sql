-- Second-generation POS features per applicant, in long form.
WITH x AS (
  SELECT *, CAST(SK_DPD > 0 AS INTEGER) AS pos_cash_paid_late, CAST(SK_DPD_DEF > 0 AS INTEGER) AS pos_cash_paid_late_with_tolerance,
    row_number() OVER (PARTITION BY SK_ID_CURR ORDER BY MONTHS_BALANCE DESC, SK_ID_PREV DESC) AS rn
  FROM pos_cash_balance
),
a AS (
  SELECT SK_ID_CURR,
    CAST(avg(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_min,
    CAST(max(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(MONTHS_BALANCE), 0) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(MONTHS_BALANCE) AS DOUBLE) AS MONTHS_BALANCE_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(SK_DPD) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(SK_DPD) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_min,
    CAST(max(SK_DPD) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(SK_DPD), 0) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(SK_DPD) AS DOUBLE) AS SK_DPD_grouped_by_SK_ID_CURR_with_var,
    CAST(avg(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_mean,
    CAST(min(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_min,
    CAST(max(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_max,
    CAST(coalesce(sum(SK_DPD_DEF), 0) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_sum,
    CAST(var_samp(SK_DPD_DEF) AS DOUBLE) AS SK_DPD_DEF_grouped_by_SK_ID_CURR_with_var,
    CAST(max(CASE WHEN rn = 1 THEN CNT_INSTALMENT_FUTURE END) AS DOUBLE) AS pos_cash_remaining_installments,
    CAST(count(CASE WHEN NAME_CONTRACT_STATUS = 'Completed' THEN 1 END) AS DOUBLE) AS pos_cash_completed_contracts,
    CAST(count(*) AS DOUBLE) AS POS_COUNT,
    CAST(count(CASE WHEN TRUE THEN pos_cash_paid_late END) AS DOUBLE) AS all_installment_pos_cash_paid_late_count,
    CAST(avg(CASE WHEN TRUE THEN pos_cash_paid_late END) AS DOUBLE) AS all_installment_pos_cash_paid_late_mean,
    CAST(count(CASE WHEN TRUE THEN pos_cash_paid_late_with_tolerance END) AS DOUBLE) AS all_installment_pos_cash_paid_late_with_tolerance_count,
    CAST(avg(CASE WHEN TRUE THEN pos_cash_paid_late_with_tolerance END) AS DOUBLE) AS all_installment_pos_cash_paid_late_with_tolerance_mean,
    CAST(coalesce(sum(CASE WHEN TRUE THEN SK_DPD END), 0) AS DOUBLE) AS all_installment_SK_DPD_sum,
    CAST(avg(CASE WHEN TRUE THEN SK_DPD END) AS DOUBLE) AS all_installment_SK_DPD_mean,
    CAST(max(CASE WHEN TRUE THEN SK_DPD END) AS DOUBLE) AS all_installment_SK_DPD_max,
    CAST(stddev_samp(CASE WHEN TRUE THEN SK_DPD END) AS DOUBLE) AS all_installment_SK_DPD_std,
    CAST(CASE WHEN count(CASE WHEN TRUE THEN SK_DPD END) = count(CASE WHEN TRUE THEN 1 END) AND count(CASE WHEN TRUE THEN SK_DPD END) > 0 THEN CASE WHEN max(CASE WHEN TRUE THEN SK_DPD END) = min(CASE WHEN TRUE THEN SK_DPD END) THEN 0.0 ELSE CASE WHEN count(CASE WHEN TRUE THEN SK_DPD END) = 2 THEN 0.0 ELSE skewness(CASE WHEN TRUE THEN SK_DPD END) * (count(CASE WHEN TRUE THEN SK_DPD END) - 2) / sqrt(count(CASE WHEN TRUE THEN SK_DPD END) * (count(CASE WHEN TRUE THEN SK_DPD END) - 1.0)) END END END AS DOUBLE) AS all_installment_SK_DPD_skew,
    CAST(CASE WHEN count(CASE WHEN TRUE THEN SK_DPD END) = count(CASE WHEN TRUE THEN 1 END) AND count(CASE WHEN TRUE THEN SK_DPD END) > 0 THEN CASE WHEN max(CASE WHEN TRUE THEN SK_DPD END) = min(CASE WHEN TRUE THEN SK_DPD END) THEN -3.0 ELSE kurtosis_pop(CASE WHEN TRUE THEN SK_DPD END) END END AS DOUBLE) AS all_installment_SK_DPD_kurt,
    CAST(coalesce(sum(CASE WHEN TRUE THEN SK_DPD_DEF END), 0) AS DOUBLE) AS all_installment_SK_DPD_DEF_sum,
    CAST(avg(CASE WHEN TRUE THEN SK_DPD_DEF END) AS DOUBLE) AS all_installment_SK_DPD_DEF_mean,
    CAST(max(CASE WHEN TRUE THEN SK_DPD_DEF END) AS DOUBLE) AS all_installment_SK_DPD_DEF_max,
    CAST(stddev_samp(CASE WHEN TRUE THEN SK_DPD_DEF END) AS DOUBLE) AS all_installment_SK_DPD_DEF_std,
    CAST(CASE WHEN count(CASE WHEN TRUE THEN SK_DPD_DEF END) = count(CASE WHEN TRUE THEN 1 END) AND count(CASE WHEN TRUE THEN SK_DPD_DEF END) > 0 THEN CASE WHEN max(CASE WHEN TRUE THEN SK_DPD_DEF END) = min(CASE WHEN TRUE THEN SK_DPD_DEF END) THEN 0.0 ELSE CASE WHEN count(CASE WHEN TRUE THEN SK_DPD_DEF END) = 2 THEN 0.0 ELSE skewness(CASE WHEN TRUE THEN SK_DPD_DEF END) * (count(CASE WHEN TRUE THEN SK_DPD_DEF END) - 2) / sqrt(count(CASE WHEN TRUE THEN SK_DPD_DEF END) * (count(CASE WHEN TRUE THEN SK_DPD_DEF END) - 1.0)) END END END AS DOUBLE) AS all_installment_SK_DPD_DEF_skew,
    CAST(CASE WHEN count(CASE WHEN TRUE THEN SK_DPD_DEF END) = count(CASE WHEN TRUE THEN 1 END) AND count(CASE WHEN TRUE THEN SK_DPD_DEF END) > 0 THEN CASE WHEN max(CASE WHEN TRUE THEN SK_DPD_DEF END) = min(CASE WHEN TRUE THEN SK_DPD_DEF END) THEN -3.0 ELSE kurtosis_pop(CASE WHEN TRUE THEN SK_DPD_DEF END) END END AS DOUBLE) AS all_installment_SK_DPD_DEF_kurt,
    CAST(count(CASE WHEN rn <= 6 THEN pos_cash_paid_late END) AS DOUBLE) AS last_6_pos_cash_paid_late_count,
    CAST(avg(CASE WHEN rn <= 6 THEN pos_cash_paid_late END) AS DOUBLE) AS last_6_pos_cash_paid_late_mean,
    CAST(count(CASE WHEN rn <= 6 THEN pos_cash_paid_late_with_tolerance END) AS DOUBLE) AS last_6_pos_cash_paid_late_with_tolerance_count,
    CAST(avg(CASE WHEN rn <= 6 THEN pos_cash_paid_late_with_tolerance END) AS DOUBLE) AS last_6_pos_cash_paid_late_with_tolerance_mean,
    CAST(coalesce(sum(CASE WHEN rn <= 6 THEN SK_DPD END), 0) AS DOUBLE) AS last_6_SK_DPD_sum,
    CAST(avg(CASE WHEN rn <= 6 THEN SK_DPD END) AS DOUBLE) AS last_6_SK_DPD_mean,
    CAST(max(CASE WHEN rn <= 6 THEN SK_DPD END) AS DOUBLE) AS last_6_SK_DPD_max,
    CAST(stddev_samp(CASE WHEN rn <= 6 THEN SK_DPD END) AS DOUBLE) AS last_6_SK_DPD_std,
    CAST(CASE WHEN count(CASE WHEN rn <= 6 THEN SK_DPD END) = count(CASE WHEN rn <= 6 THEN 1 END) AND count(CASE WHEN rn <= 6 THEN SK_DPD END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 6 THEN SK_DPD END) = min(CASE WHEN rn <= 6 THEN SK_DPD END) THEN 0.0 ELSE CASE WHEN count(CASE WHEN rn <= 6 THEN SK_DPD END) = 2 THEN 0.0 ELSE skewness(CASE WHEN rn <= 6 THEN SK_DPD END) * (count(CASE WHEN rn <= 6 THEN SK_DPD END) - 2) / sqrt(count(CASE WHEN rn <= 6 THEN SK_DPD END) * (count(CASE WHEN rn <= 6 THEN SK_DPD END) - 1.0)) END END END AS DOUBLE) AS last_6_SK_DPD_skew,
    CAST(CASE WHEN count(CASE WHEN rn <= 6 THEN SK_DPD END) = count(CASE WHEN rn <= 6 THEN 1 END) AND count(CASE WHEN rn <= 6 THEN SK_DPD END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 6 THEN SK_DPD END) = min(CASE WHEN rn <= 6 THEN SK_DPD END) THEN -3.0 ELSE kurtosis_pop(CASE WHEN rn <= 6 THEN SK_DPD END) END END AS DOUBLE) AS last_6_SK_DPD_kurt,
    CAST(coalesce(sum(CASE WHEN rn <= 6 THEN SK_DPD_DEF END), 0) AS DOUBLE) AS last_6_SK_DPD_DEF_sum,
    CAST(avg(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) AS DOUBLE) AS last_6_SK_DPD_DEF_mean,
    CAST(max(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) AS DOUBLE) AS last_6_SK_DPD_DEF_max,
    CAST(stddev_samp(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) AS DOUBLE) AS last_6_SK_DPD_DEF_std,
    CAST(CASE WHEN count(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) = count(CASE WHEN rn <= 6 THEN 1 END) AND count(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) = min(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) THEN 0.0 ELSE CASE WHEN count(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) = 2 THEN 0.0 ELSE skewness(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) * (count(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) - 2) / sqrt(count(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) * (count(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) - 1.0)) END END END AS DOUBLE) AS last_6_SK_DPD_DEF_skew,
    CAST(CASE WHEN count(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) = count(CASE WHEN rn <= 6 THEN 1 END) AND count(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) = min(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) THEN -3.0 ELSE kurtosis_pop(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) END END AS DOUBLE) AS last_6_SK_DPD_DEF_kurt,
    CAST(count(CASE WHEN rn <= 12 THEN pos_cash_paid_late END) AS DOUBLE) AS last_12_pos_cash_paid_late_count,
    CAST(avg(CASE WHEN rn <= 12 THEN pos_cash_paid_late END) AS DOUBLE) AS last_12_pos_cash_paid_late_mean,
    CAST(count(CASE WHEN rn <= 12 THEN pos_cash_paid_late_with_tolerance END) AS DOUBLE) AS last_12_pos_cash_paid_late_with_tolerance_count,
    CAST(avg(CASE WHEN rn <= 12 THEN pos_cash_paid_late_with_tolerance END) AS DOUBLE) AS last_12_pos_cash_paid_late_with_tolerance_mean,
    CAST(coalesce(sum(CASE WHEN rn <= 12 THEN SK_DPD END), 0) AS DOUBLE) AS last_12_SK_DPD_sum,
    CAST(avg(CASE WHEN rn <= 12 THEN SK_DPD END) AS DOUBLE) AS last_12_SK_DPD_mean,
    CAST(max(CASE WHEN rn <= 12 THEN SK_DPD END) AS DOUBLE) AS last_12_SK_DPD_max,
    CAST(stddev_samp(CASE WHEN rn <= 12 THEN SK_DPD END) AS DOUBLE) AS last_12_SK_DPD_std,
    CAST(CASE WHEN count(CASE WHEN rn <= 12 THEN SK_DPD END) = count(CASE WHEN rn <= 12 THEN 1 END) AND count(CASE WHEN rn <= 12 THEN SK_DPD END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 12 THEN SK_DPD END) = min(CASE WHEN rn <= 12 THEN SK_DPD END) THEN 0.0 ELSE CASE WHEN count(CASE WHEN rn <= 12 THEN SK_DPD END) = 2 THEN 0.0 ELSE skewness(CASE WHEN rn <= 12 THEN SK_DPD END) * (count(CASE WHEN rn <= 12 THEN SK_DPD END) - 2) / sqrt(count(CASE WHEN rn <= 12 THEN SK_DPD END) * (count(CASE WHEN rn <= 12 THEN SK_DPD END) - 1.0)) END END END AS DOUBLE) AS last_12_SK_DPD_skew,
    CAST(CASE WHEN count(CASE WHEN rn <= 12 THEN SK_DPD END) = count(CASE WHEN rn <= 12 THEN 1 END) AND count(CASE WHEN rn <= 12 THEN SK_DPD END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 12 THEN SK_DPD END) = min(CASE WHEN rn <= 12 THEN SK_DPD END) THEN -3.0 ELSE kurtosis_pop(CASE WHEN rn <= 12 THEN SK_DPD END) END END AS DOUBLE) AS last_12_SK_DPD_kurt,
    CAST(coalesce(sum(CASE WHEN rn <= 12 THEN SK_DPD_DEF END), 0) AS DOUBLE) AS last_12_SK_DPD_DEF_sum,
    CAST(avg(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) AS DOUBLE) AS last_12_SK_DPD_DEF_mean,
    CAST(max(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) AS DOUBLE) AS last_12_SK_DPD_DEF_max,
    CAST(stddev_samp(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) AS DOUBLE) AS last_12_SK_DPD_DEF_std,
    CAST(CASE WHEN count(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) = count(CASE WHEN rn <= 12 THEN 1 END) AND count(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) = min(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) THEN 0.0 ELSE CASE WHEN count(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) = 2 THEN 0.0 ELSE skewness(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) * (count(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) - 2) / sqrt(count(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) * (count(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) - 1.0)) END END END AS DOUBLE) AS last_12_SK_DPD_DEF_skew,
    CAST(CASE WHEN count(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) = count(CASE WHEN rn <= 12 THEN 1 END) AND count(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) = min(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) THEN -3.0 ELSE kurtosis_pop(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) END END AS DOUBLE) AS last_12_SK_DPD_DEF_kurt,
    CAST(count(CASE WHEN rn <= 30 THEN pos_cash_paid_late END) AS DOUBLE) AS last_30_pos_cash_paid_late_count,
    CAST(avg(CASE WHEN rn <= 30 THEN pos_cash_paid_late END) AS DOUBLE) AS last_30_pos_cash_paid_late_mean,
    CAST(count(CASE WHEN rn <= 30 THEN pos_cash_paid_late_with_tolerance END) AS DOUBLE) AS last_30_pos_cash_paid_late_with_tolerance_count,
    CAST(avg(CASE WHEN rn <= 30 THEN pos_cash_paid_late_with_tolerance END) AS DOUBLE) AS last_30_pos_cash_paid_late_with_tolerance_mean,
    CAST(coalesce(sum(CASE WHEN rn <= 30 THEN SK_DPD END), 0) AS DOUBLE) AS last_30_SK_DPD_sum,
    CAST(avg(CASE WHEN rn <= 30 THEN SK_DPD END) AS DOUBLE) AS last_30_SK_DPD_mean,
    CAST(max(CASE WHEN rn <= 30 THEN SK_DPD END) AS DOUBLE) AS last_30_SK_DPD_max,
    CAST(stddev_samp(CASE WHEN rn <= 30 THEN SK_DPD END) AS DOUBLE) AS last_30_SK_DPD_std,
    CAST(CASE WHEN count(CASE WHEN rn <= 30 THEN SK_DPD END) = count(CASE WHEN rn <= 30 THEN 1 END) AND count(CASE WHEN rn <= 30 THEN SK_DPD END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 30 THEN SK_DPD END) = min(CASE WHEN rn <= 30 THEN SK_DPD END) THEN 0.0 ELSE CASE WHEN count(CASE WHEN rn <= 30 THEN SK_DPD END) = 2 THEN 0.0 ELSE skewness(CASE WHEN rn <= 30 THEN SK_DPD END) * (count(CASE WHEN rn <= 30 THEN SK_DPD END) - 2) / sqrt(count(CASE WHEN rn <= 30 THEN SK_DPD END) * (count(CASE WHEN rn <= 30 THEN SK_DPD END) - 1.0)) END END END AS DOUBLE) AS last_30_SK_DPD_skew,
    CAST(CASE WHEN count(CASE WHEN rn <= 30 THEN SK_DPD END) = count(CASE WHEN rn <= 30 THEN 1 END) AND count(CASE WHEN rn <= 30 THEN SK_DPD END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 30 THEN SK_DPD END) = min(CASE WHEN rn <= 30 THEN SK_DPD END) THEN -3.0 ELSE kurtosis_pop(CASE WHEN rn <= 30 THEN SK_DPD END) END END AS DOUBLE) AS last_30_SK_DPD_kurt,
    CAST(coalesce(sum(CASE WHEN rn <= 30 THEN SK_DPD_DEF END), 0) AS DOUBLE) AS last_30_SK_DPD_DEF_sum,
    CAST(avg(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) AS DOUBLE) AS last_30_SK_DPD_DEF_mean,
    CAST(max(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) AS DOUBLE) AS last_30_SK_DPD_DEF_max,
    CAST(stddev_samp(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) AS DOUBLE) AS last_30_SK_DPD_DEF_std,
    CAST(CASE WHEN count(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) = count(CASE WHEN rn <= 30 THEN 1 END) AND count(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) = min(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) THEN 0.0 ELSE CASE WHEN count(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) = 2 THEN 0.0 ELSE skewness(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) * (count(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) - 2) / sqrt(count(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) * (count(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) - 1.0)) END END END AS DOUBLE) AS last_30_SK_DPD_DEF_skew,
    CAST(CASE WHEN count(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) = count(CASE WHEN rn <= 30 THEN 1 END) AND count(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) > 0 THEN CASE WHEN max(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) = min(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) THEN -3.0 ELSE kurtosis_pop(CASE WHEN rn <= 30 THEN SK_DPD_DEF END) END END AS DOUBLE) AS last_30_SK_DPD_DEF_kurt,
    CASE WHEN count(CASE WHEN rn <= 6 THEN 1 END) = 0 THEN NULL WHEN count(CASE WHEN rn <= 6 THEN SK_DPD END) < count(CASE WHEN rn <= 6 THEN 1 END) THEN NULL WHEN count(CASE WHEN rn <= 6 THEN 1 END) = 1 THEN 0.0 ELSE regr_slope(CASE WHEN rn <= 6 THEN CAST(SK_DPD AS DOUBLE) END, CASE WHEN rn <= 6 THEN rn - 1.0 END) END AS "6_period_trend_SK_DPD",
    CASE WHEN count(CASE WHEN rn <= 6 THEN 1 END) = 0 THEN NULL WHEN count(CASE WHEN rn <= 6 THEN SK_DPD_DEF END) < count(CASE WHEN rn <= 6 THEN 1 END) THEN NULL WHEN count(CASE WHEN rn <= 6 THEN 1 END) = 1 THEN 0.0 ELSE regr_slope(CASE WHEN rn <= 6 THEN CAST(SK_DPD_DEF AS DOUBLE) END, CASE WHEN rn <= 6 THEN rn - 1.0 END) END AS "6_period_trend_SK_DPD_DEF",
    CASE WHEN count(CASE WHEN rn <= 6 THEN 1 END) = 0 THEN NULL WHEN count(CASE WHEN rn <= 6 THEN CNT_INSTALMENT_FUTURE END) < count(CASE WHEN rn <= 6 THEN 1 END) THEN NULL WHEN count(CASE WHEN rn <= 6 THEN 1 END) = 1 THEN 0.0 ELSE regr_slope(CASE WHEN rn <= 6 THEN CAST(CNT_INSTALMENT_FUTURE AS DOUBLE) END, CASE WHEN rn <= 6 THEN rn - 1.0 END) END AS "6_period_trend_CNT_INSTALMENT_FUTURE",
    CASE WHEN count(CASE WHEN rn <= 12 THEN 1 END) = 0 THEN NULL WHEN count(CASE WHEN rn <= 12 THEN SK_DPD END) < count(CASE WHEN rn <= 12 THEN 1 END) THEN NULL WHEN count(CASE WHEN rn <= 12 THEN 1 END) = 1 THEN 0.0 ELSE regr_slope(CASE WHEN rn <= 12 THEN CAST(SK_DPD AS DOUBLE) END, CASE WHEN rn <= 12 THEN rn - 1.0 END) END AS "12_period_trend_SK_DPD",
    CASE WHEN count(CASE WHEN rn <= 12 THEN 1 END) = 0 THEN NULL WHEN count(CASE WHEN rn <= 12 THEN SK_DPD_DEF END) < count(CASE WHEN rn <= 12 THEN 1 END) THEN NULL WHEN count(CASE WHEN rn <= 12 THEN 1 END) = 1 THEN 0.0 ELSE regr_slope(CASE WHEN rn <= 12 THEN CAST(SK_DPD_DEF AS DOUBLE) END, CASE WHEN rn <= 12 THEN rn - 1.0 END) END AS "12_period_trend_SK_DPD_DEF",
    CASE WHEN count(CASE WHEN rn <= 12 THEN 1 END) = 0 THEN NULL WHEN count(CASE WHEN rn <= 12 THEN CNT_INSTALMENT_FUTURE END) < count(CASE WHEN rn <= 12 THEN 1 END) THEN NULL WHEN count(CASE WHEN rn <= 12 THEN 1 END) = 1 THEN 0.0 ELSE regr_slope(CASE WHEN rn <= 12 THEN CAST(CNT_INSTALMENT_FUTURE AS DOUBLE) END, CASE WHEN rn <= 12 THEN rn - 1.0 END) END AS "12_period_trend_CNT_INSTALMENT_FUTURE"
  FROM x GROUP BY SK_ID_CURR
),
newest AS (SELECT SK_ID_CURR, SK_ID_PREV FROM x WHERE rn = 1),
l AS (
  SELECT x.SK_ID_CURR,
    CAST(count(CASE WHEN TRUE THEN pos_cash_paid_late END) AS DOUBLE) AS last_loan_pos_cash_paid_late_count,
    CAST(coalesce(sum(CASE WHEN TRUE THEN pos_cash_paid_late END), 0) AS DOUBLE) AS last_loan_pos_cash_paid_late_sum,
    CAST(avg(CASE WHEN TRUE THEN pos_cash_paid_late END) AS DOUBLE) AS last_loan_pos_cash_paid_late_mean,
    CAST(avg(CASE WHEN TRUE THEN pos_cash_paid_late_with_tolerance END) AS DOUBLE) AS last_loan_pos_cash_paid_late_with_tolerance_mean,
    CAST(coalesce(sum(CASE WHEN TRUE THEN SK_DPD END), 0) AS DOUBLE) AS last_loan_SK_DPD_sum,
    CAST(avg(CASE WHEN TRUE THEN SK_DPD END) AS DOUBLE) AS last_loan_SK_DPD_mean,
    CAST(max(CASE WHEN TRUE THEN SK_DPD END) AS DOUBLE) AS last_loan_SK_DPD_max,
    CAST(stddev_samp(CASE WHEN TRUE THEN SK_DPD END) AS DOUBLE) AS last_loan_SK_DPD_std,
    CAST(coalesce(sum(CASE WHEN TRUE THEN SK_DPD_DEF END), 0) AS DOUBLE) AS last_loan_SK_DPD_DEF_sum,
    CAST(avg(CASE WHEN TRUE THEN SK_DPD_DEF END) AS DOUBLE) AS last_loan_SK_DPD_DEF_mean,
    CAST(max(CASE WHEN TRUE THEN SK_DPD_DEF END) AS DOUBLE) AS last_loan_SK_DPD_DEF_max,
    CAST(stddev_samp(CASE WHEN TRUE THEN SK_DPD_DEF END) AS DOUBLE) AS last_loan_SK_DPD_DEF_std
  FROM x JOIN newest n ON x.SK_ID_CURR = n.SK_ID_CURR AND x.SK_ID_PREV = n.SK_ID_PREV
  GROUP BY x.SK_ID_CURR
)
SELECT * FROM (SELECT a.*, l.* EXCLUDE (SK_ID_CURR) FROM a LEFT JOIN l ON a.SK_ID_CURR = l.SK_ID_CURR) w UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
