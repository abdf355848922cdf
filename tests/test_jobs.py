import hashlib

import pytest
from pyspark.sql import functions as F

from controlscope.operators import hash_sample
from controlscope.plans import access, receivables


@pytest.mark.parametrize("k", [0, 1, 25, 700, 1999, 2000, 5000])
def test_hash_sample_is_exact_for_any_size(spark, k):
    rows = [(i, f"C{i % 1500}" if i % 3 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "row_id long, key string").repartition(7)
    order = sorted((hashlib.md5(f"42:{key or ''}".encode()).hexdigest(), i) for i, key in rows)
    got = hash_sample(df, k, 42, F.col("key"), F.col("row_id")).collect()
    assert sorted(r.row_id for r in got) == sorted(i for _, i in order[:k])


# Made-up receivables and accounts.
INVOICES = "Customer,Invoice Number,Invoice Date,Due Date,Amount,Status\nAcme,I1,2026-01-01,2026-01-31,100.00,Open\nAcme,I2,2026-06-01,2026-07-31,50.00,Open\nBolt,I3,2026-06-01,2026-06-20,30.00,Open\nBolt,I4,2026-06-01,2026-06-20,30.00,Paid\n"
ACCOUNTS = "user_id,name,email,department,role,system,access_level,last_login,status,mfa_enabled\nE1,Ann,a@x.test,IT,Analyst,CRM,Read,2026-06-01,Active,Yes\nE2,Bo,b@x.test,IT,Analyst,CRM,Read,2026-06-25,Active,Yes\n"
