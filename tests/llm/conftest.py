import pytest

from tastetrail.llm.queries import multilingual_vocabulary
from tastetrail.llm.tables import SCHEMAS
from tastetrail.operators.frames import create_local_df


@pytest.fixture(scope="session")
def table(spark):
    """Build a corpus table from rows, padding missing trailing columns with nulls."""

    def build(name, rows):
        n_cols = SCHEMAS[name].count(",") + 1
        return create_local_df(
            spark,
            [(*row, *[None] * (n_cols - len(row))) for row in rows],
            SCHEMAS[name],
        ).repartition(3)

    return build


@pytest.fixture(scope="session")
def vocabulary():
    return multilingual_vocabulary()
