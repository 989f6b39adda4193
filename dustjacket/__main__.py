"""Entry point for ``python -m dustjacket`` and ``spark-submit``."""

from dustjacket.cli import main

main()
