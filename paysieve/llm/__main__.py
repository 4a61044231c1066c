"""Entry point for ``python -m paysieve.llm`` and for ``spark-submit``."""

from paysieve.llm.cli import main

main()
