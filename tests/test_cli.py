import json

import pytest

from jobledger.cli import main
from tests.builders import (
    payload,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(args)
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_publish_requires_answer_source(location):
    with pytest.raises(SystemExit):
        main(["publish", location, "--run-id", "r"])
