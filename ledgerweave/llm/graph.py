"""Graph helpers of the training-data operators."""

from ..operators.components import components, join_evenly
from ..session import saved

__all__ = ["components", "join_evenly", "saved"]
