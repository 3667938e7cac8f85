"""Reading CSV exports: columns by name, the spellings of pandas and of this library, and values that must fail."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from loanlens.sources import tables
from loanlens.sources.tables import read_csv_table, read_table, write_table

HEADER = "ocupacion,cliente_id,email_hash,fecha_registro,ciudad,edad,genero,estrato,nivel_educativo,ingreso_mensual_estimado,canal_adquisicion,score_externo,tiene_producto_ahorro,numero_dependientes,dispositivo_principal"


def _export(scratch: str, name: str, text: str) -> str:
    path = os.path.join(scratch, f"{name}.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_columns_by_name_and_spellings(spark, scratch):
    # Made up: a quoted line break, doubled quotes, a backslash, spaces, empty text and nulls.
    row = '"",7,h,2025-01-31,"a ""b""\nc\\, d ",41.0, F,,x,1000.0,NA,,TRUE,0,null'
    got = read_csv_table(spark, _export(scratch, "spellings", f"{HEADER}\n{row}\n"), "clientes").first()
    assert got.asDict() == {
        "ocupacion": "", "cliente_id": 7, "email_hash": "h", "fecha_registro": dt.date(2025, 1, 31),
        "ciudad": 'a "b"\nc\\, d ', "edad": 41, "genero": " F", "estrato": None, "nivel_educativo": "x",
        "ingreso_mensual_estimado": 1000, "canal_adquisicion": "NA", "score_externo": None,
        "tiene_producto_ahorro": True, "numero_dependientes": 0, "dispositivo_principal": "null",
    }


@pytest.mark.parametrize("cells", ["o,7.5,h,2025-01-31", "o,7,h,31/01/2025", "o,7,h,2025-02-30", "o,x,h,", 'o,"7\n",h,2025-01-31'])
def test_unreadable_value_fails(spark, scratch, cells):
    path = _export(scratch, f"bad-{abs(hash(cells))}", f"{HEADER}\n{cells},c,41,F,1,x,1,w,1,true,0,d\n")
    with pytest.raises(Exception, match=" is no "):
        read_csv_table(spark, path, "clientes").collect()


def test_missing_column_fails(spark, scratch):
    with pytest.raises(ValueError, match="cliente_id"):
        read_csv_table(spark, _export(scratch, "short", "ocupacion\nx\n"), "clientes")


@pytest.mark.parametrize("name", ["clientes", "creditos", "pagos", "eventos_app"])
def test_round_trip(spark, scratch, sf0001, name):
    table = read_table(spark, sf0001, name)
    path = os.path.join(scratch, f"trip-{name}")
    write_table(table, path, fmt="csv")
    back = read_csv_table(spark, path, name)
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()


def test_files_stay_small(spark, scratch, sf0001, monkeypatch):
    monkeypatch.setattr(tables, "CSV_FILE_ROWS", 40)
    table = read_table(spark, sf0001, "clientes").coalesce(1)
    path = os.path.join(scratch, "small-files")
    write_table(table, path, fmt="csv")
    assert len(glob.glob(f"{path}/*.csv")) == -(-table.count() // 40) > 1
    back = read_csv_table(spark, path, "clientes")
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
