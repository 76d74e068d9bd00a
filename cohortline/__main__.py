"""Entry point for ``python -m cohortline`` and spark-submit."""

from cohortline.cli import main

if __name__ == "__main__":
    main()
