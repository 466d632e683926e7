"""CLI entry point: ``python -m cardloom --help``."""

from cardloom.cli import main

if __name__ == "__main__":
    main()
