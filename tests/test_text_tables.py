"""Text exports: what is written comes back, cell by cell."""

from eyeflow.sources.text_tables import clean_names, read_text_table, write_text_table


def test_header_labels_become_plain_names():
    labels = ["Sub Num", " Prescreen Notes ", "-3100", "33", "Target.Side", "target side", "??", "Âge (mois)"]
    assert clean_names(labels) == ["sub_num", "prescreen_notes", "f_m3100", "f_33", "target_side", "target_side_2", "column", "âge_mois"]


#: Made-up cells that plain text formats tend to change.
CELLS = ["007", "7.0", "a,b", 'say "no"', "two\nlines", "carriage\r\nreturn\r", "", None, " padded ", "\t", ".", "NA", "-", "Zoë – 5 €", '"', '""', "\\", "\\\"x", "#", "null"]


def test_cells_survive_writing_and_reading(spark, tmp_path):
    rows = [(i, cell, CELLS[-i - 1]) for i, cell in enumerate(CELLS)]
    table = spark.createDataFrame(rows, "number int, one string, `Other Cell` string")
    for encoding in ("windows-1252", "UTF-8"):
        path = str(tmp_path / encoding)
        write_text_table(table.repartition(3), path, encoding, labels={"number": "Row Number"})
        found = read_text_table(spark, path, encoding, types={"row_number": "int"})
        assert found.columns == ["row_number", "one", "other_cell"]
        assert sorted(map(tuple, found.collect())) == rows


def test_unknown_characters_and_missing_marks(spark, tmp_path):
    path = str(tmp_path / "marks")
    write_text_table(spark.createDataFrame([("日本 x", ".", "NC"), ("🙂", "-", "12"), ("b", " ", None)], "a string, b string, c string"), path, "windows-1252")
    found = read_text_table(spark, path, "windows-1252", missing=(".", "-"), types={"c": "int"})
    assert sorted(map(tuple, found.collect())) == [("?", None, 12), ("?? x", None, None), ("b", " ", None)]


def test_files_are_in_the_named_character_set(spark, tmp_path):
    write_text_table(spark.createDataFrame([("é",)], "Name string").coalesce(1), str(tmp_path / "raw"), "windows-1252")
    (file,) = (tmp_path / "raw").glob("*.csv")
    assert file.read_bytes() == b"Name\n\xe9\n"
