import pytest

from controlscope.plans import access as A
from oracle import assert_same

CASES = [
    (A.login_age_job, A.LOGIN_AGE_SQL),
    (A.classify_job, A.CLASSIFY_SQL),
    (A.terminated_job, A.TERMINATED_SQL),
    (A.dormant_job, A.DORMANT_SQL),
    (A.mfa_sensitive_job, A.MFA_SENSITIVE_SQL),
    (A.mfa_standard_job, A.MFA_STANDARD_SQL),
    (A.excess_privilege_job, A.EXCESS_PRIVILEGE_SQL),
    (A.contractor_job, A.CONTRACTOR_SQL),
    (A.duplicates_job, A.DUPLICATES_SQL),
    (A.summary_job, A.SUMMARY_SQL),
    (A.kpis_job, A.KPIS_SQL),
    (A.listing_job, A.LISTING_SQL),
    (A.clean_text_job, A.CLEAN_TEXT_SQL),
    (A.quality_job, A.QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_access_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)
