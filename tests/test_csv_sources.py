"""CSV deliveries: exact text, columns by name, declared types, and failures instead of silent NULLs."""

import pytest
from pyspark.sql import types as T

from wardflow.sources.csv_tables import read_csv_table
from wardflow.sources.tables import SOURCE_SCHEMAS, read_source

KINDS = T.StructType([T.StructField(name, kind) for name, kind in {
    "id": T.StringType(), "n": T.IntegerType(), "share": T.DoubleType(), "flag": T.BooleanType(),
    "at": T.TimestampNTZType(), "day": T.DateType()}.items()])


def write(folder, name, text):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def test_values_keep_their_text_and_types(spark, tmp_path):
    odd = ['a "quoted", text', "back\\slash\\", " spaced ", "two\nlines\r\nand more", "", "NULL", "é ", "\\\"", "'"]
    rows = [f'2025-01-02,"{text.replace(chr(34), chr(34) * 2)}",x,{n}.0,0.1,True,2025-01-02T03:04:05.678901'
            for n, text in enumerate(odd)] + [",,,,,,"]
    path = write(tmp_path, "t.csv", "day,id,extra,n,share,flag,at\n" + "\n".join(rows) + "\n")
    got = read_csv_table(spark, path, KINDS)
    assert got.schema == KINDS
    got = got.collect()
    assert [r.id for r in got] == [*odd, None] and [r.n for r in got] == [*range(len(odd)), None]
    assert str(got[0].at) == "2025-01-02 03:04:05.678901" and str(got[0].day) == "2025-01-02"
    assert (got[0].share, got[0].flag) == (0.1, True) and tuple(got[-1]) == (None,) * 6


@pytest.mark.parametrize("row", ['"a",1.5,1,True,,', '"a",x,1,True,,', '"a",1,y,True,,', '"a",1,1,maybe,,',
                                 '"a",1,1,True,2025-13-01T00:00:00,', '"a",99999999999,1,True,,', '"a","",1,True,,'])
def test_unfit_values_fail_the_load(spark, tmp_path, row):
    path = write(tmp_path, "t.csv", f"id,n,share,flag,at,day\n{row}\n")
    with pytest.raises(Exception, match="holds a value that is no"):
        read_csv_table(spark, path, KINDS).collect()


def test_missing_columns_fail_and_parquet_comes_first(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns day"):
        read_csv_table(spark, write(tmp_path, "t.csv", "id,n,share,flag,at\n"), KINDS)
    names = SOURCE_SCHEMAS["patients"].names
    write(tmp_path, "patients.csv", ",".join(reversed(names)) + "\n1,2,3.0,NR-EAST,\"female\",44,\"PAT-1\"\n")
    (row,) = read_source(spark, str(tmp_path), "patients", with_position=True).collect()
    assert (row.patient_id, row.age, row.deprivation_decile, row._source_file) == ("PAT-1", 44, 3, "patients.csv")
    spark.createDataFrame([], SOURCE_SCHEMAS["patients"]).write.parquet(f"{tmp_path}/patients.parquet")
    assert read_source(spark, str(tmp_path), "patients").collect() == []
