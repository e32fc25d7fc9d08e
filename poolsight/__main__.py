"""Entry point for `python -m poolsight` and for spark-submit."""

from poolsight.cli import main

if __name__ == "__main__":
    main()
