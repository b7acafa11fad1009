"""Command line: run the receipt application or the socket word count.

    python -m coldbrew app TABLES_DIR ROOT [--drain]
    python -m coldbrew words-socket [--host HOST] [--port PORT]

``app`` runs the batch enrichment on the tables in TABLES_DIR, writing under
ROOT, then the promotion stream on its export until stopped (or until the
export is consumed, with ``--drain``).  ``words-socket`` prints word counts
per one-second batch of a TCP text socket until stopped.
"""

from __future__ import annotations

import argparse

from coldbrew.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coldbrew")
    sub = parser.add_subparsers(dest="command", required=True)
    app = sub.add_parser("app", help="batch enrichment, then the promotion stream")
    app.add_argument("tables_dir")
    app.add_argument("root")
    app.add_argument("--drain", action="store_true", help="stop once the export is consumed")
    words = sub.add_parser("words-socket", help="per-second word counts of a text socket")
    words.add_argument("--host", default="localhost")
    words.add_argument("--port", type=int, default=9999)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "app":
        from coldbrew.plans.app import run_receipt_app

        _, query = run_receipt_app(spark, args.tables_dir, args.root, until_drained=args.drain)
        if not args.drain:
            query.awaitTermination()
    else:
        from coldbrew.streaming.words import start_socket_word_count

        start_socket_word_count(spark, args.host, args.port).awaitTermination()


if __name__ == "__main__":
    main()
