"""Parsing and validation of single till lines."""

import pytest

from tillpop.operators import classify_lines, parse_transactions, rejected_rows

# Malformed and unusual lines, made up for the test.  Each maps to the
# (product_id, customer_id) purchase it gives under country 'Italy', the
# rejection reason, or 'filtered' (neither a purchase nor an error).
CASES = [
    ("", "too_few_fields"),
    ("1,P,d,2,t,u,7", "too_few_fields"),
    ("1,P,d,2,t,u,7,", "too_few_fields"),
    ("1,P,d,2,t,u,7,,,", "too_few_fields"),
    ("1,P,d,2,t,u,7,Italy,extra", ("P", 7)),
    ("1,P,d,2,t,u,7, Italy", "filtered"),
    ("1,,d,2,t,u,7,Italy", ("", 7)),
    ("id,product,text,qty,date,price,customer,country", "bad_quantity"),
    ('1,P,"a,b",2,t,u,7,Italy', "bad_quantity"),
    ("1,P,d,2.0,t,u,7,France", "bad_quantity"),
    ("1,P,d, 2,t,u,7,Italy", "bad_quantity"),
    ("1,P,d,2 ,t,u,7,Italy", "bad_quantity"),
    ("1,P,d,,t,u,7,Italy", "bad_quantity"),
    ("1,P,d,many,t,u,7,Italy", "bad_quantity"),
    ("1,P,d,６,t,u,7,Italy", "bad_quantity"),
    ("1,P,d,2147483648,t,u,7,Italy", "bad_quantity"),
    ("1,P,d,-2147483649,t,u,7,Italy", "bad_quantity"),
    ("1,P,d,2147483647,t,u,7,Italy", ("P", 7)),
    ("1,P,d,+2,t,u,7,Italy", ("P", 7)),
    ("1,P,d,0002,t,u,7,Italy", ("P", 7)),
    ("1,P,d,2,t,u,,Italy", "bad_customer_id"),
    ("1,P,d,2,t,u,,France", "filtered"),
    ("1,P,d,-2,t,u,x,Italy", "filtered"),
    ("1,P,d,0,t,u,x,Italy", "filtered"),
    ("1,P,d,2,t,u,7.0,Italy", "bad_customer_id"),
    ("1,P,d,2,t,u,C7,Italy", "bad_customer_id"),
    ("1,A-1,d,2,t,u,7,Italy", ("A-1", 7)),
    ("1,A-B,d,2,t,u,7,Italy", ("A-B", 7)),
    ("1,P,d,2,t,u,-7,Italy", ("P", -7)),
    ("1,P,d,2,t,u,+7,Italy", ("P", 7)),
    ("1,P,d,2,t,u,7-8,Italy", "bad_customer_id"),
    ("1,P,d,2,t,u,007,Italy", ("P", 7)),
    ("1,P,d,2,t,u,3000000000,Italy", ("P", 3000000000)),
    ("1,P,d,2,t,u,9223372036854775808,Italy", "bad_customer_id"),
    ("1,p,d,2,t,u,7,Italy", ("p", 7)),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_single_line_outcomes(spark, line, expected):
    lines = spark.createDataFrame([(line,)], "value STRING")
    row = classify_lines(lines, "Italy").first()
    if isinstance(expected, tuple):
        assert row["reason"] is None and row["is_purchase"]
        assert (row["product_id"], row["customer_id"]) == expected
    elif expected == "filtered":
        assert row["reason"] is None and not row["is_purchase"]
    else:
        assert row["reason"] == expected and not row["is_purchase"]


def test_parse_keeps_repeats_and_exact_text(spark):
    # Made-up lines: a repeated line, padded text fields and a long description.
    long_text = "x" * 5000
    lines = spark.createDataFrame(
        [("1,P, d ,3,t,u,,Italy ",), ("1,P, d ,3,t,u,,Italy ",),
         (f"2,Q,{long_text},1,t,u,5,France",), ("",)], "value STRING")
    rows = parse_transactions(lines).collect()
    assert len(rows) == 3
    assert rows[0]["description"] == " d " and rows[0]["country"] == "Italy "
    assert rows[0]["customer_id"] is None and rows[0]["quantity"] == 3
    assert rows[2]["description"] == long_text


def test_rejected_rows_under_all_and_one_country(spark):
    lines = spark.createDataFrame(
        [("1,P,d,2,t,u,,Italy",), ("1,P,d,2,t,u,,France",), ("",), ("a,b,c,x,e,f,g,h",)],
        "value STRING")
    under_all = sorted(r["reason"] for r in rejected_rows(lines).collect())
    assert under_all == ["bad_customer_id", "bad_customer_id", "bad_quantity", "too_few_fields"]
    under_italy = sorted(r["reason"] for r in rejected_rows(lines, "Italy").collect())
    assert under_italy == ["bad_customer_id", "bad_quantity", "too_few_fields"]
