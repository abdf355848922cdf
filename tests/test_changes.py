import pytest
from pyspark.sql import functions as F

from controlscope.operators.sampling import sample_target
from controlscope.plans import changes as C
from helpers import CHANGE_COLS, CHANGE_DEFAULTS, table


def _prep(spark, rows):
    return C.prepare(table(spark, CHANGE_COLS, rows, CHANGE_DEFAULTS))


@pytest.mark.parametrize("population,override,expected", [
    (24, None, 24), (25, None, 25), (99, None, 25), (100, None, 40), (1000, None, 40),
    (10, 50, 10), (1000, 0, 40), (1000, 60, 60),
])
def test_sample_target(population, override, expected):
    assert sample_target(population, override) == expected


def test_emergencies_exceed_target(spark):
    rows = [dict(change_id=f"CHG-{i:03d}", is_emergency=" YES") for i in range(30)]
    rows += [dict(change_id=f"CHG-N{i:03d}", is_emergency="No") for i in range(70)]
    prep = _prep(spark, rows)
    plan = C.plan_sample(prep)
    assert (plan.population, plan.emergencies, plan.target, plan.random_count) == (100, 30, 40, 10)
    plan25 = C.plan_sample(prep, C.ChangeConfig(sample_size=25))
    drawn = C.sample(prep, plan25)
    assert drawn.count() == 30
    assert drawn.where(F.col("selection_method") != C.TARGETED).count() == 0


def test_sample_is_stable_under_repartition_and_ordered(spark):
    rows = [dict(change_id=f"CHG-{i:04d}", is_emergency="Yes" if i % 17 == 0 else "No")
            for i in range(300)]
    rows.append(dict(change_id=None))
    prep = _prep(spark, rows)
    plan = C.plan_sample(prep)
    a = C.sample(prep, plan).orderBy("sample_number").collect()
    b = C.sample(prep.repartition(7), plan).orderBy("sample_number").collect()
    assert [r.row_id for r in a] == [r.row_id for r in b]
    assert [r.sample_number for r in a] == list(range(1, len(a) + 1))
    ids = [(r.change_id is not None, r.change_id or "", r.row_id) for r in a]
    assert ids == sorted(ids)
    assert len(a) == plan.emergencies + plan.random_count == 40


def test_random_fill_matches_brute_force(spark):
    import hashlib
    rows = [dict(change_id=f"CHG-{i % 90:04d}") for i in range(200)]  # repeated ids
    prep = _prep(spark, rows)
    plan = C.plan_sample(prep, C.ChangeConfig(sample_size=33))
    got = sorted(r.row_id for r in C.sample(prep, plan).collect())
    keyed = sorted((hashlib.md5(f"42:CHG-{(i - 1) % 90:04d}".encode()).hexdigest(), i)
                   for i in range(1, 201))
    assert got == sorted(i for _, i in keyed[:33])


def test_empty_population_is_an_error(spark):
    prep = _prep(spark, [dict()]).limit(0)
    with pytest.raises(ValueError):
        C.plan_sample(prep)


def test_rules_and_blank_people(spark):
    rows = [
        dict(row_id=1, requested_by=" ", approved_by=None, implemented_by=""),
        dict(row_id=2, requested_by="Alice", implemented_by=" alice "),
        dict(row_id=3, approved_by="BOB", implemented_by="bob"),
        dict(row_id=4, approval_date="2026-01-05", implementation_date="2026-01-04"),
        dict(row_id=5, request_date="2026-01-02", approval_date="1/2/2026", implementation_date="2026-01-02"),
        dict(row_id=6, request_date="2026-01-02", approval_date="2026-01-02", implementation_date="2026-01-02",
             is_emergency="yes"),
        dict(row_id=7, tested="false"),
        dict(row_id=8, implementation_date="TBD", status="completed"),
    ]
    got = sorted((r.row_id, r.exception_type) for r in C.exceptions(_prep(spark, rows)).collect())
    assert got == [
        (1, C.MISSING_APPROVAL), (2, C.SOD_REQUESTER), (3, C.SOD_APPROVER), (4, C.BEFORE_APPROVAL),
        (5, C.SAME_DAY), (7, C.NOT_TESTED), (8, C.NO_IMPL_DATE),
    ]


def test_workpaper_marks_missing_approval_and_notes(spark):
    # Sample of three changes; the second lacks an approver. Exceptions:
    # Change Not Tested on the first, Missing Approval on the second.
    rows = [
        dict(row_id=1, change_id="CHG-1", approved_by="Ann", tested="No"),
        dict(row_id=2, change_id="CHG-2", approved_by=None),
        dict(row_id=3, change_id="CHG-3", approved_by="Ann"),
    ]
    prep = _prep(spark, rows)
    plan = C.plan_sample(prep)
    wp = C.workpaper(C.sample(prep, plan), C.exceptions(prep)).orderBy("sample_number").collect()
    assert [r.approval_documented for r in wp] == ["Yes", "No ⚠️", "Yes"]
    assert [r.auditor_notes for r in wp] == ["⚠️ See Exceptions Sheet", "⚠️ See Exceptions Sheet", ""]
    assert all(r.review_date == "" and r.testing_evidence == "" for r in wp)


def test_summary_counts(spark, sf01):
    prep = C.prepare(spark.read.parquet(f"{sf01}/change_log.parquet"))
    plan = C.plan_sample(prep)
    drawn = C.sample(prep, plan)
    exc = C.exceptions(prep)
    s = C.summary(exc, plan).first()
    assert s.population == prep.count()
    assert s.sample_size_selected == drawn.count() == plan.emergencies + plan.random_count
    assert s.exceptions == exc.count()
    assert s.normal_changes == s.population - s.emergency_changes


def test_workpaper_rows_without_an_id_share_their_marks(spark):
    # Two sampled changes have no id; one of them lacks an approver.
    rows = [
        dict(row_id=1, change_id=None, approved_by="Ann"),
        dict(row_id=2, change_id=None, approved_by=None),
        dict(row_id=3, change_id="CHG-3", approved_by="Ann"),
    ]
    prep = _prep(spark, rows)
    wp = C.workpaper(C.sample(prep, C.plan_sample(prep)), C.exceptions(prep)).orderBy("row_id").collect()
    assert [(r.approval_documented, r.auditor_notes) for r in wp] == [
        ("No ⚠️", "⚠️ See Exceptions Sheet"), ("No ⚠️", "⚠️ See Exceptions Sheet"), ("Yes", ""),
    ]
