"""Order analytics for online shops on Apache Spark."""

from ordermill.session import build_session
from ordermill.sources.shop import Shop
from ordermill.sources.warehouse import Warehouse

__all__ = ["Shop", "Warehouse", "build_session"]
