"""Entry point for `python -m tillbook` and spark-submit."""

from tillbook.cli import main

main()
