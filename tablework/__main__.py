"""CLI entry point. Run `python -m tablework` or pass this file to spark-submit."""

from tablework.cli import main

if __name__ == "__main__":
    main()
