from conftest import assert_frames_match, duck

from riskloom.plans.summary import APPLICANT_HISTORY_SUMMARY_SQL, applicant_history_summary


def test_applicant_history_summary_matches_sql(spark, sf_dir):
    got = applicant_history_summary(spark, sf_dir)
    con = duck(sf_dir)
    res = con.execute(APPLICANT_HISTORY_SUMMARY_SQL)
    assert_frames_match(got, res.fetchall(), [d[0] for d in res.description], ["SK_ID_CURR"])


def test_applicant_history_summary_odd_rows(spark, odd_dir):
    got = applicant_history_summary(spark, odd_dir)
    con = duck(odd_dir)
    res = con.execute(APPLICANT_HISTORY_SUMMARY_SQL)
    assert_frames_match(got, res.fetchall(), [d[0] for d in res.description], ["SK_ID_CURR"])
