"""Plans of contract checks."""

from curatio.operators.contracts import apply_contract
from curatio.plans.feeds import parse_feed
from curatio.plans.retail import FEEDS
from curatio.sources.json_lines import LANDED_SCHEMA, scan_lines


def test_fields_are_found_without_searching_all_entries_for_each(spark, capsys):
    lines = scan_lines(spark.createDataFrame([], LANDED_SCHEMA))
    apply_contract(lines, FEEDS["sale_feed"].contract).explain(True)
    plan = capsys.readouterr().out
    assert "array_position" in plan
    assert "filter(entries" not in plan


def test_the_last_of_repeated_keys_wins_and_missing_ones_are_listed(spark):
    line = '{"SaleId":1,"sale_id":2,"OrderId":3,"SaleId":4,"Quantity":"5"},'  # made up for the test
    landed = spark.createDataFrame([(1, "f", 1, line, None)], LANDED_SCHEMA)
    row = apply_contract(scan_lines(landed), FEEDS["sale_feed"].contract).first()
    assert not row["valid"]
    assert row["errors"] == ["ProductId:missing", "Quantity:type"]
    whole = spark.createDataFrame([(1, "f", 1, line.replace('"5"', '5,"ProductId":6'), None)], LANDED_SCHEMA)
    assert apply_contract(scan_lines(whole), FEEDS["sale_feed"].contract).first()["record"].SaleId == 4


def test_keys_are_parsed_only_where_they_are_used(spark, capsys):
    parsed = parse_feed(spark.createDataFrame([], LANDED_SCHEMA), "sale_feed")
    parsed.select("valid", "record").explain(True)
    assert "map_keys" not in capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]


# Made up for the test: lines that look like plain ones, or nearly.
PRODUCTS = [
    '{"ProductId":1,"Name":"a","ManufacturedCountry":"KN","WeightGrams":2},',
    '{ "WeightGrams": 2, "ProductId": 1, "Name": "a, b: [c] \\u00f6", "ManufacturedCountry": "" } ,\r',
    '{"ProductId":1,"Name":5,"ManufacturedCountry":"KN","WeightGrams":2,"x":1}',
    '{"ProductId":1,"Name":5,"ManufacturedCountry":"a\\"b","WeightGrams":2,"x":1}',
    '{"ProductId":1,"Name":["a"],"ManufacturedCountry":"KN","WeightGrams":2}',
    '{"ProductId":1,"ProductId":2,"Name":"a","ManufacturedCountry":"KN","WeightGrams":2}',
    '{"ProductId":1,"Product_Id":"2","Name":"a","ManufacturedCountry":"KN","WeightGrams":2}',
    '{"ProductId":1.0,"Name":"a","ManufacturedCountry":"KN","WeightGrams":2}',
    '{"ProductId":9223372036854775808,"Name":"a","ManufacturedCountry":"KN","WeightGrams":2}',
    '{"ProductId":1,"Name":"a}","ManufacturedCountry":"KN","WeightGrams":2}',
    '{"ProductId":1,"Name":null,"ManufacturedCountry":"KN","WeightGrams":2}',
    '{"ProductId":1,"Name":"a","ManufacturedCountry":"KN","WeightGrams":2,}',
    '{"productId":1,"Name":"a","ManufacturedCountry":"KN","WeightGrams":2}',
    '{"ProductId":01,"Name":"a","ManufacturedCountry":"KN","WeightGrams":2}',
    '1{"ProductId":1,"Name":"a","ManufacturedCountry":"KN","WeightGrams":2}',
    '[{"ProductId":1,"Name":"a","ManufacturedCountry":"KN","WeightGrams":2}',
]


def test_plain_lines_are_read_as_all_others(spark):
    landed = spark.createDataFrame([(i, "f", i, line, None) for i, line in enumerate(PRODUCTS)], LANDED_SCHEMA)
    columns = ["line_id", "status", "keys", "errors", "valid", "record"]
    got = parse_feed(landed, "product_feed").select(columns).orderBy("line_id").collect()
    assert got == apply_contract(scan_lines(landed), FEEDS["product_feed"].contract).select(columns).orderBy("line_id").collect()
    assert [r.line_id for r in got if r.valid] == [0, 1, 5, 9]
