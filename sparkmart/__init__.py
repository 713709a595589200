"""Marketing and content analytics on Spark, for a web shop, a news site and the shop's CRM."""

from sparkmart.params import Params
from sparkmart.plans.marts import Marts
from sparkmart.session import build_session

__all__ = ["Marts", "Params", "build_session"]
