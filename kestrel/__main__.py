"""Command-line entry for the batch jobs.

    spark-submit kestrel/__main__.py top-movie-ratings --ratings R --movies M --dest D
    python -m kestrel ticket-load --users U --event E --date T --sales S --dest D

On a cluster the master and resources come from spark-submit; locally the
session runs in-process.
"""

from __future__ import annotations

import argparse

from kestrel.plans import ratings_reports, star, tickets
from kestrel.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    for name, help_text in [("top-movie-ratings", "movies rated more than ten times, best first"),
                            ("movie-count-by-genre", "ratings per genre of frequently rated movies")]:
        job = jobs.add_parser(name, help=help_text)
        job.add_argument("--ratings", required=True)
        job.add_argument("--movies", required=True)
        job.add_argument("--dest", required=True)

    for name, help_text in [("movie-count-by-occupation-genre", "ratings per occupation and genre"),
                            ("user-preferred-movies", "ratings of frequent movies with viewer and genre")]:
        job = jobs.add_parser(name, help=help_text)
        job.add_argument("--ratings", required=True)
        job.add_argument("--movies", required=True)
        job.add_argument("--viewers", required=True)
        job.add_argument("--dest", required=True)

    job = jobs.add_parser("ticket-load", help="load the ticket tables from delimited files")
    for table in ("users", "event", "date", "sales"):
        job.add_argument(f"--{table}", required=True)
    job.add_argument("--dest", required=True)
    job.add_argument("--on-violation", choices=["fail", "report", "quarantine"], default="report")
    job.add_argument("--database")

    job = jobs.add_parser("star-load", help="load the star tables from gzip files by name prefix")
    job.add_argument("--folder", required=True)
    for table in star.STAR_SCHEMAS:
        job.add_argument(f"--{table}-prefix", required=True)
    job.add_argument("--dest", required=True)
    job.add_argument("--files-per-table", type=int)
    return parser


def run(argv: list[str] | None = None, spark=None) -> None:
    """Run one job as named by ``argv`` (see ``--help``)."""
    args = _parser().parse_args(argv)
    spark = spark or build_session(f"kestrel-{args.job}")
    if args.job == "top-movie-ratings":
        ratings_reports.run_top_movie_ratings(spark, args.ratings, args.movies, args.dest)
    elif args.job == "movie-count-by-genre":
        ratings_reports.run_movie_count_by_genre(spark, args.ratings, args.movies, args.dest)
    elif args.job == "movie-count-by-occupation-genre":
        ratings_reports.run_movie_count_by_occupation_genre(
            spark, args.ratings, args.movies, args.viewers, args.dest)
    elif args.job == "user-preferred-movies":
        ratings_reports.run_user_preferred_movies(spark, args.ratings, args.movies, args.viewers, args.dest)
    elif args.job == "ticket-load":
        files = {t: getattr(args, t) for t in ("users", "event", "date", "sales")}
        tickets.bulk_load_tickets(spark, files, args.dest, args.on_violation, args.database)
    elif args.job == "star-load":
        prefixes = {t: getattr(args, f"{t}_prefix") for t in star.STAR_SCHEMAS}
        star.load_star_tables(spark, args.folder, prefixes, args.dest,
                              files_per_table=args.files_per_table)


if __name__ == "__main__":
    run()
