import contextlib
import io
import os
import tempfile

from starmart.sources.csv_extracts import read_csv_positioned


def test_text_dialect_bom_zip_quotes_newlines_and_nulls(spark):
    folder = tempfile.mkdtemp()
    # Made-up rows: a header behind a byte-order mark, a zip with a leading zero, a quoted line break,
    # doubled quotes, an empty quoted city and a null (empty unquoted) city.
    text = (
        "\ufeffcustomer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
        '"c1","u1","01037","sao ""paulo""","SP"\n'
        '"c2","u2","2000","",SP\n'
        '"c3","u3","03000",,"RJ"\n'
        '"c4","u4","03000","rio\nclaro","SP"\n'
    )
    with open(os.path.join(folder, "customers.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    rows = {r.customer_id: r for r in read_csv_positioned(spark, os.path.join(folder, "customers.csv"), "customers").collect()}
    assert set(rows) == {"c1", "c2", "c3", "c4"} and rows["c4"].customer_city == "rio\nclaro"
    assert rows["c1"].customer_zip_code_prefix == "01037" and rows["c1"].customer_city == 'sao "paulo"'
    assert rows["c2"].customer_city == "" and rows["c2"].customer_zip_code_prefix == "2000"
    assert rows["c3"].customer_city is None
    assert [rows[c].ord for c in ("c1", "c2", "c3", "c4")] == [0, 1, 2, 3]


def test_multiline_review_text_is_one_record(spark):
    folder = tempfile.mkdtemp()
    # A made-up review whose comment spans two lines.
    text = (
        "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
        '"r1","o1",5,,"chegou\r\nantes do prazo",2018-01-01 00:00:00,2018-01-02 10:30:00\n'
        '"r2","o2",1,"",,2018-01-03 00:00:00,\n'
    )
    with open(os.path.join(folder, "reviews.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    rows = read_csv_positioned(spark, os.path.join(folder, "reviews.csv"), "reviews").orderBy("ord").collect()
    assert len(rows) == 2
    assert rows[0].review_comment_message == "chegou\r\nantes do prazo" and rows[0].review_comment_title is None
    assert rows[1].review_comment_title == "" and rows[1].review_answer_timestamp is None


def test_null_tokens_are_optional(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "sellers.csv"), "w", encoding="utf-8") as f:
        f.write('seller_id,seller_zip_code_prefix,seller_city,seller_state\n"s1","01037","NA","SP"\n')
    path = os.path.join(folder, "sellers.csv")
    assert read_csv_positioned(spark, path, "sellers").first().seller_city == "NA"
    assert read_csv_positioned(spark, path, "sellers", null_tokens=("NA",)).first().seller_city is None


def test_rows_of_many_files_are_numbered_without_a_shuffle(spark, tmp_path):
    # Made-up sellers in three files, more than one batch of rows in the second.
    sizes, cities = (3, 25_000, 40), []
    for i, size in enumerate(sizes):
        names = [f"city {i}-{k}" for k in range(size)]
        cities += names
        lines = "".join(f'"s","01037","{name}","SP"\n' for name in names)
        (tmp_path / f"part-{i}.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\n" + lines, encoding="utf-8")
    found = read_csv_positioned(spark, str(tmp_path), "sellers")
    assert [(r.ord, r.seller_city) for r in found.orderBy("ord").collect()] == list(enumerate(cities))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain(mode="formatted")
    shuffles = [part for part in plan.getvalue().split("\n\n") if ") Exchange\n" in part]
    assert not any("seller_city" in part for part in shuffles)
