import datetime as dt
import uuid

import pytest
from calltally.session import checkpoint_root, last_existing


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_last_existing_finds_the_end(spark, tmp_path):
    for n in range(7):
        assert last_existing(spark, lambda i: f"{tmp_path}/{i}") == n - 1
        (tmp_path / str(n)).mkdir()
