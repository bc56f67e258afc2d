"""The person record, the message envelope and the topic layout.

One field specification replaces the field list that a producer, an archiver
and a live analysis would otherwise each repeat: every operator takes its
names, types, SQL types and fill-in defaults from ``RECORD_FIELDS``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    """One record field.

    ``kind`` is the JSON-level kind used for validation: ``int`` (signed
    32-bit integer), ``double``, ``bool`` or ``text``.  ``default`` is the
    value an archiver fills in when the key is absent from a payload; the
    markers ``"$run"`` and ``"$topic"`` stand for the reader's run id and the
    topic the message arrived on.
    """

    name: str
    kind: str
    sql_type: str
    default: object
    max_chars: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return {
            "int": T.IntegerType(),
            "double": T.DoubleType(),
            "bool": T.BooleanType(),
            "text": T.StringType(),
        }[self.kind]


RUN_DEFAULT = "$run"
TOPIC_DEFAULT = "$topic"

# The 16 record fields in record order, with SQL column types and the
# defaults an archiver gives absent keys.
RECORD_FIELDS: tuple[Field, ...] = (
    Field("id_persona", "int", "INT", 0),
    Field("demo_id", "text", "VARCHAR(100)", RUN_DEFAULT, 100),
    Field("topic_destino", "text", "VARCHAR(100)", TOPIC_DEFAULT, 100),
    Field("zona", "text", "VARCHAR(100)", TOPIC_DEFAULT, 100),
    Field("nombre", "text", "VARCHAR(100)", "", 100),
    Field("apellido", "text", "VARCHAR(100)", "", 100),
    Field("edad", "int", "INT", 0),
    Field("genero", "text", "VARCHAR(10)", "", 10),
    Field("ciudad", "text", "VARCHAR(100)", "", 100),
    Field("estado", "text", "VARCHAR(100)", "", 100),
    Field("ocupacion", "text", "VARCHAR(100)", "", 100),
    Field("nivel_estudios", "text", "VARCHAR(100)", "", 100),
    Field("ingreso_mensual", "double", "DECIMAL(10,2)", 0.0),
    Field("antiguedad_anos", "int", "INT", 0),
    Field("activo", "bool", "BOOLEAN", False),
    Field("fecha_registro", "text", "VARCHAR(30)", "", 30),
)

FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in RECORD_FIELDS)
FIELDS_BY_NAME = {f.name: f for f in RECORD_FIELDS}

RECORD_SCHEMA = T.StructType([T.StructField(f.name, f.spark_type, True) for f in RECORD_FIELDS])

# Pending records before routing: no topic or zone yet, ids may exceed 32 bits.
PENDING_FIELDS: tuple[str, ...] = tuple(n for n in FIELD_NAMES if n not in ("topic_destino", "zona"))

# The message envelope as a stream source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
MESSAGE_COLUMNS: tuple[str, ...] = tuple(f.name for f in MESSAGE_SCHEMA.fields)
POSITION: tuple[str, str, str] = ("topic", "partition", "offset")

# The five zone topics the publisher routes to, in zone order, and their zone labels.
ZONE_TOPICS: tuple[str, ...] = (
    "datos-usuarios-zona1",
    "datos-usuarios-zona2",
    "datos-usuarios-zona3",
    "datos-usuarios-zona4",
    "datos-usuarios-zona5",
)
ZONE_LABELS: tuple[str, ...] = ("zona1", "zona2", "zona3", "zona4", "zona5")
UNKNOWN_ZONE = "zona-desconocida"

DEFAULT_RUN_ID = "presentacion_1"
SQL_TABLE = "personas_demo"
