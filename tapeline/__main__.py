"""Entry point for ``python -m tapeline`` and for spark-submit."""

from tapeline.cli import main

if __name__ == "__main__":
    main()
