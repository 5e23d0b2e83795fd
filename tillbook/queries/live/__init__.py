"""Queries that run the streaming jobs by replaying stored tables as streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.ledger import LINE_KEY
from tillbook.functions.money import total
from tillbook.functions.pos import POS_LINE_ID
from tillbook.queries import QUARTER_END_SETTINGS
from tillbook.settings import Settings
from tillbook.sources.books import Books
from tillbook.sources.scratch import run_concurrently
from tillbook.streaming import replies
