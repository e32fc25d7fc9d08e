"""Entry point for `python -m poolsight.llm`."""

from poolsight.llm.cli import main

if __name__ == "__main__":
    main()
