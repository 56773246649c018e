import os

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.session import create_local_session
from tallyhouse.sources.outputs import Outputs
from tests.awkward_tables import generate_edge_case_tables
from tests.comparing import FORBIDDEN_PLAN_OPERATORS, physical_plan
from tests.inputs import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # Test inputs are too small to benefit from the C2 JIT compiler or a concurrent GC.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        " -XX:+UseParallelGC",
    }
    session = create_local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def job_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written during one test."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    save = DataFrameWriter.save

    def capture_plan(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(physical_plan(get_df(instance)))
            return action(instance, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(checkpoint, lambda df: df))
    monkeypatch.setattr(
        DataFrameWriter, "save", capture_plan(save, lambda writer: writer._df)
    )
    yield plans
    assert not any(map(FORBIDDEN_PLAN_OPERATORS.search, plans))


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
