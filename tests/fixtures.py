"""A small hand-made school extract with known answers.

All rows are made up for the tests.  Student ids are 16-byte values built from
short labels; enrolments hold them as hex text, one in upper case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def sid(label: str) -> bytes:
    return label.encode().rjust(16, b"\0")


def hexid(label: str) -> str:
    return sid(label).hex()


BIG_NEGATIVE = -9000000000000000001

ALUNO = [
    (sid("a1"), 10, "15-17", 100),
    (sid("a1"), 10, "15-17", 100),
    (sid("a2"), 10, "15-17", 100),
    (sid("a3"), 10, "15-17", BIG_NEGATIVE),
    (sid("a4"), 20, "11-14", None),
    (sid("a5"), 30, "11-14", 100),
    (sid("a6"), 20, "18+", 100),
]
ESCOLA = [(1, 100), (2, 100)]
TURMA = [
    (2000, 10, hexid("a1")),
    (2000, 10, hexid("a1")),
    (2000, 10, hexid("a2").upper()),
    (2000, 10, hexid("a3")),
    (2000, 20, hexid("a4")),
    (2001, 20, hexid("a6")),
]
AVALIACAO = [
    (sid("a1"), 10, 90.0, "1", 4.1, 4.9, None, 7.0),
    (sid("a1"), 10, 90.0, "2", 5.8, 4.9, None, 8.0),
    (sid("a2"), 10, 80.0, "1", 3.0, 3.0, None, 3.0),
    (sid("a2"), 10, 80.0, "2", 3.0, 3.0, None, 3.0),
    (sid("a2"), 10, 80.0, "3", 7.0, 7.0, None, 6.0),
    (sid("a3"), 10, None, "1", 9.0, None, None, 9.0),
    (sid("a3"), 10, 70.0, "2", 2.0, 6.0, None, 2.0),
    (sid("a4"), 20, 60.0, "1", 8.0, 8.0, None, 8.0),
    (sid("a5"), 30, 60.0, "1", 8.0, 8.0, None, 8.0),
    (sid("a6"), 20, 100.0, "x", 10.2, 5.0, None, 4.94),
]
D = dt.date
FREQUENCIA = [
    *[(1, sid("a1"), 10, D(2000, 2, 1), D(2000, 2, 29), "disciplina_1", 90.0)] * 3,
    (1, sid("a1"), 10, D(2000, 2, 1), D(2000, 2, 15), "disciplina_2", 80.0),
    (1, sid("a2"), 10, D(2000, 3, 1), D(2000, 3, 1), "disciplina_3", 70.0),
    (9, sid("a2"), 99, D(2000, 4, 1), D(2000, 4, 30), "disciplina_9", 101.0),
    (2, sid("a3"), 10, D(2000, 12, 1), D(2001, 1, 15), "disciplina_4", 60.0),
    (2, sid("a6"), 20, D(2000, 5, 1), None, "disciplina_1", 50.0),
]

SCHEMAS = {
    "aluno": "id_aluno binary, id_turma bigint, faixa_etaria string, bairro bigint",
    "escola": "id_escola bigint, bairro bigint",
    "turma": "ano bigint, id_turma bigint, id_aluno string",
    "avaliacao": "id_aluno binary, id_turma bigint, frequencia double, bimestre string, "
    "disciplina_1 double, disciplina_2 double, disciplina_3 double, disciplina_4 double",
    "frequencia": "id_escola bigint, id_aluno binary, id_turma bigint, data_inicio date, data_fim date, "
    "disciplina string, frequencia double",
}
ROWS = {"aluno": ALUNO, "escola": ESCOLA, "turma": TURMA, "avaliacao": AVALIACAO, "frequencia": FREQUENCIA}


def raw_frames(spark: SparkSession) -> dict[str, DataFrame]:
    return {t: spark.createDataFrame(ROWS[t], SCHEMAS[t]) for t in ROWS}


def write_extract(spark: SparkSession, folder: str) -> str:
    """Write the fixture as one Parquet file per table, like a raw extract."""
    import os

    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    for t, df in raw_frames(spark).items():
        pq.write_table(df.toArrow(), f"{folder}/{t}.parquet")
    return folder
