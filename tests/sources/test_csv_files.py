import pytest

from stewardry.sources.csv_files import export_csv, read_lines, read_zone_csv
from tests.comparing import assert_same_rows

HEADER = '"LocationID","Borough","Zone","service_zone"\n'


def test_export_round_trips_special_characters(frame, tmp_path):
    texts = [
        'a "b", c',
        " padded ",
        "back\\",
        '\\"',
        "two\nlines\r\n",
        "#first",
        "",
        None,
        "😀",
        "\t",
    ]
    df = frame("text string, id int", [(text, i) for i, text in enumerate(texts)])
    assert_same_rows(export_csv(df, str(tmp_path / "export")), df)


def test_quoted_and_unquoted_missing_values_are_read_as_null(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        HEADER + '1,"Harbor","N/A",N/A\r\n2,,"","Ring, Outer"\r\n'
    )
    assert_same_rows(
        read_zone_csv(spark, str(tmp_path)),
        [(1, "Harbor", None, None), (2, None, None, "Ring, Outer")],
    )


@pytest.mark.parametrize("text", ["id,a,b,c\n1,x,y,z\n", HEADER + "one,x,y,z\n"])
def test_invalid_header_or_id_raises(spark, tmp_path, text):
    (tmp_path / "zones.csv").write_text(text)
    with pytest.raises(Exception, match="zones.csv"):
        read_zone_csv(spark, str(tmp_path)).collect()


def test_lines_are_numbered_per_file_across_partitions(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 300)
    files = {
        name: [f"{name} {i}" if i % 9 else "" for i in range(1, 200)]
        for name in ("a.csv", "b.csv")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)).drop("line_id"), expected)
