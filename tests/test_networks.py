import numpy as np
import pytest

from loanloom.learning import examples
from loanloom.learning.classifiers import make_perceptron, get_tuning_grid


def test_perceptron_has_no_tuning_grid():
    with pytest.raises(ValueError, match="neither a depth nor a penalty"):
        get_tuning_grid(make_perceptron(8), 3)
