"""Each report against its reference SQL run by DuckDB over the same tables."""

import pytest

from sparkfin.plans import accounting as A

from compare import assert_same_rows, rows_of_duck, rows_of_spark


def test_journal_balance_check_matches_reference_sql(spark, duck, sf, scratch):
    df = A.journal_balance_check(spark, sf, out_dir=scratch)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duck(duck, A.JOURNAL_BALANCE_CHECK_SQL, df.columns))
