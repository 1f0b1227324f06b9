"""Entry point for ``python -m nightmart`` and spark-submit."""

from nightmart.cli import main

if __name__ == "__main__":
    main()
