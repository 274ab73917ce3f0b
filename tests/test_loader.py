"""Loading raw extracts: type mapping, validation before writes, reruns."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boletim.plans.refresh import refresh_marts
from boletim.sources.raw import MissingInputError, UnsupportedTypeError, ingest, raw_schema_report
from boletim.sources.warehouse import Warehouse, schema_name
from tests import fixtures as fx


def test_ingest_and_refresh_twice(spark):
    folder = fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for _ in range(2):
        counts = {r.tabela: r.linhas for r in ingest(spark, folder, wh).collect()}
        assert counts == {t: len(rows) for t, rows in fx.ROWS.items()}
        report = {r.relacao: (r.esquema, r.linhas) for r in refresh_marts(spark, wh).collect()}
        assert report["mart_resultado_por_faixa_etaria"] == ("marts", 2)
        assert report["stg_frequencia"] == ("staging", len(fx.FREQUENCIA))
    assert wh.table("raw", "aluno").schema["id_aluno"].dataType.simpleString() == "string"
    assert wh.table("raw", "avaliacao").schema["bimestre"].dataType.simpleString() == "bigint"


def test_missing_inputs_are_all_named(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    pq.write_table(pa.table({"id_escola": [1], "bairro": [2]}), f"{folder}/escola.parquet")
    with pytest.raises(MissingInputError) as err:
        ingest(spark, folder, Warehouse(spark, tempfile.mkdtemp(prefix="wh-")))
    assert set(err.value.missing) == {"aluno", "turma", "frequencia", "avaliacao"}


def test_unsupported_type_fails_before_any_write(spark):
    folder = fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-"))
    pq.write_table(pa.table({"id_escola": [1], "bairro": [[1, 2]]}), f"{folder}/escola.parquet")
    root = tempfile.mkdtemp(prefix="wh-")
    with pytest.raises(UnsupportedTypeError):
        ingest(spark, folder, Warehouse(spark, root))
    assert os.listdir(root) == []
    kinds = {(r.tabela, r.coluna): r.tipo for r in raw_schema_report(spark, folder).collect()}
    assert kinds[("escola", "bairro")] == "unsupported"
    assert kinds[("avaliacao", "bimestre")] == "bigint"
    assert kinds[("aluno", "id_aluno")] == "text"


def test_unsigned_ids_stay_integers(spark):
    folder = fx.write_extract(spark, tempfile.mkdtemp(prefix="extract-"))
    big = 2**63 - 5
    pq.write_table(pa.table({"id_escola": pa.array([big], pa.uint64()), "bairro": pa.array([1.5], pa.float32())}), f"{folder}/escola.parquet")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    ingest(spark, folder, wh)
    row = wh.table("raw", "escola").first()
    assert row.id_escola == big and row.bairro == 1.5


def test_schema_names():
    assert schema_name("marts", "dw", "prod") == "marts"
    assert schema_name("staging", "dw", "prod") == "dw_staging"
    assert schema_name(None, "dw", "prod") == "dw"
    assert schema_name(" Staging ", "dw", "dev") == "staging"
    assert schema_name(None, "dw", "dev") == "raw"
    assert schema_name("extra", "dw", "dev") == "dw_extra"
