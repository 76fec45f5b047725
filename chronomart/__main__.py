"""CLI entry point. Run `python -m chronomart` or pass this file to spark-submit."""

from chronomart.cli import main

if __name__ == "__main__":
    main()
