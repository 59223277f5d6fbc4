import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "uf_dir", "mun_dir", "populacao", "pib", "telefonia", "idhm", "homicidios", "rais_estab",
    "rais_escolaridade", "simples", "estabelecimentos", "pix_envelope",
    "documents", "pages", "simples_text", "estabelecimentos_text", "pix_json",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("panelkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="panelkit-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="panelkit-test-")
