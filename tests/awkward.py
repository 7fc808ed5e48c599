"""Generate a small test dataset in which nearly every row is an edge case.

All data is synthetic, and the malformed lines and records are intentional.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cellmill.plans.inputs import DEEP_TABLES
from cellmill.sources.tables import SCHEMAS

START = datetime(2026, 3, 1, tzinfo=UTC)
BLOCK_SIZE = 2**14

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# run_id: sequencer, module, mismatches, write_fastq
RUNS = {
    "plain": (None, None, None, True),
    "exact": ("miseq", "demux", 0, True),
    "lenient": ("nextseq", "complete", 3, False),
    "negative": ("nextseq", "complete", -1, None),
    "0042": ("miseq", "fastq", 2, True),
    "cased": ("NextSeq", "complete", 1, True),
    "padded": ("miseq", "complete ", 1, False),
    "colliding": (None, None, 1, True),
    "gappy": (None, None, 1, False),
    "ragged": (None, None, 5, False),
    "sheetless": (None, "demux", 1, False),
    "idle": (None, None, None, None),
}

SHEETS = {
    "plain": [
        ("prøve/試料", 'pool, "rep 2"', "AAAAAAAA"),
        ("2041", "0042", "CCCCCCCC"),
        ("other", "0042", "GGGGGGGG"),
        ("", "", "TTTTTTTT"),
        ("Undetermined", "Undetermined", "ACGTACGT"),
    ],
    "exact": [("p", "a=b%41~+*", "AAAAAAAA"), ("p", "two\nlines", "AAAAAAAC")],
    "lenient": [("p", "1e5", "AAAAAAAA"), ("p", "_hidden", "CCCCCCCA")],
    "negative": [("p", "s", "AAAAAAAA"), ("p", "t", "AAAAAAAA")],
    "0042": [("p", "s", "AAAAAAAA"), ("p", "S", "CCCCCAAA")],
    "cased": [("p", "s", "AAAAAAAA")],
    "padded": [("p", "s", "AAAAAAAA")],
    "unlisted": [("p", "s", "AAAAAAAA")],
    "colliding": [("p", "s", "AAAAAAAA")] * 3
    + [
        ("p", "t", "AAACAAAC"),
        ("p", "u", "CAACAAAC"),
        ("p", "v", "GGGGGGGG"),
    ],
    "gappy": [("p", None, "AAAAAAAA"), ("p", "s", None), (None, "t", "AAAAAAAC")],
    "ragged": [
        ("p", "s", "acgt"),
        ("p", "t", "TTTT"),
        ("p", "u", ""),
        ("p", "v", ""),
        ("p", "w", "ACGT\n"),
    ],
}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, and deep-library tables copy their base tables."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        for output_name in {name, DEEP_TABLES.get(name, name)}:
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                data_dir / f"{output_name}.parquet",
            )
    return str(data_dir)


def reverse_complement(bases: str) -> str:
    return bases.translate(str.maketrans("ACGT", "TGCA"))[::-1]


class EdgeCaseDataGenerator(random.Random):
    """Generates tables from small value pools so that duplicates, ties and near matches are common."""

    def tables(self) -> dict[str, list[tuple]]:
        repeat_a = self.dna(24)
        repeat_b = self.dna(24)
        palindrome_arm = self.dna(11)
        self.special_inserts = [
            repeat_a,
            repeat_b,
            palindrome_arm + reverse_complement(palindrome_arm),
        ]
        self.contigs = {
            "chr1": self.dna(700) + "NNRø" + self.dna(596),
            "chr10": "".join(repeat_a + self.dna(3) for _ in range(50))
            + self.special_inserts[2],
            "chr2": "".join(repeat_b + self.dna(3) for _ in range(51)),
        }
        self.barcodes = [self.dna(16) for _ in range(36)]
        self.barcodes += ["AA" + self.barcodes[0][2:], "CC" + self.barcodes[0][2:]]
        self.umis = [
            "ACGTACGT",
            "CCGTACGT",
            "CAGTACGT",
            "CAGTACGA",
            "TTTTGGGG",
            "GATTACAG",
        ]
        tables = {
            "sequencing_runs": [
                (run, *settings, 8, 8, 16, 44, START) for run, settings in RUNS.items()
            ],
            "sample_manifest": [
                (run, 7 * i - 9, *row)
                for run, sheet in SHEETS.items()
                for i, row in enumerate(sheet)
            ],
            "barcode_whitelist": [
                (self.choice(["{}", " {}\t", "{}\r"]).format(cb),)
                for cb in self.barcodes[2:] * 2 + [""]
            ],
            "genome_fasta": self.fasta(),
            "gene_annotation": self.annotation(),
            "basecall_files": self.repeated(self.basecalls()),
            "cluster_reads": self.repeated(self.cluster_reads()),
            "fastq_lines": self.fastq(),
            "sam_alignments": self.repeated(self.alignments()),
            "cell_labels": [
                ("0042", cb, self.choice(["a", "a", "b", None]))
                for cb in self.barcodes * 2
            ],
            "catalogue_lines": self.catalogues(),
            "qc_report_lines": self.reports(),
        }
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def dna(self, length: int) -> str:
        return "".join(self.choices("ACGT", k=length))

    def qualities(self, length: int) -> str:
        return "".join(self.choices("@+>?E#", k=length))

    def miscall(self, bases: str, error_counts: tuple[int, ...] = (0, 0, 1, 2)) -> str:
        for pos in self.sample(
            range(len(bases)), min(self.choice(error_counts), len(bases))
        ):
            bases = bases[:pos] + self.choice("ACGTN") + bases[pos + 1 :]
        return bases

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 40

    def line_numbers(self, count: int) -> list[int]:
        """Return increasing line numbers with gaps, so that adjacent lines often fall in different blocks."""
        numbers = [self.randint(-5, 5)]
        while len(numbers) < count:
            numbers.append(
                numbers[-1] + self.choice([1, 1, 1, 2, BLOCK_SIZE // 3, 2**33])
            )
        return numbers

    def fasta(self) -> list[tuple]:
        chr1 = self.contigs["chr1"]
        offsets = sorted({0, 900, len(chr1), *self.sample(range(len(chr1)), 40)})
        chunks = [
            self.choice([str, str.lower])(chr1[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        split_idx = offsets.index(900)
        lines = [
            "ACGTACGT",
            " >chr1 first part",
            *chunks[:split_idx],
            "",
            ">chr10\twhole",
            self.contigs["chr10"] + "\r",
        ]
        lines += [
            ">empty",
            ">",
            "ACß",
            ">chr1",
            *chunks[split_idx:],
            ">chr2\r",
            "\t" + self.contigs["chr2"],
        ]
        return list(zip(self.line_numbers(len(lines)), lines))

    def annotation(self) -> list[tuple]:
        rows = []
        for _ in range(45):
            start = self.randint(1, 1300)
            biotype = self.choice(
                ["pre_miRNA", "tRNA", "piRNA", "lncRNA", "TRNA", None]
            )
            locus = (
                start,
                start + self.choice([0, 25, 25, 60]),
                self.choice(["+", "-", None]),
            )
            gene = (
                self.choice("gGé") + str(self.randint(1, 12)),
                self.choice(["x", "Y", None]),
                biotype,
            )
            rows.append(
                (
                    self.choice(list(self.contigs)),
                    self.choice(["gene", "gene", "exon"]),
                    *locus,
                    *gene,
                    None,
                    None,
                )
            )
        rows.append(
            (
                "chr1",
                "gene",
                1000,
                10**15,
                "-",
                "vast\t100%",
                None,
                "protein_coding",
                None,
                None,
            )
        )
        self.matures = [
            (1, 22),
            (2, 23),
            (245, 266),
            (245, 266),
            (690, 711),
            (1279, 1300),
            (1285, 1306),
            (40, 41),
        ]
        for i, (start, end) in enumerate([*self.matures * 2, (5000, 5021)]):
            strand = "+" if i < len(self.matures) else self.rarely("-", None)
            rows.append(
                (
                    "chr1",
                    "transcript",
                    start,
                    end,
                    strand,
                    "g1",
                    None,
                    None,
                    self.rarely(f"m{i % 7}", None),
                    "miRNA",
                )
            )
        return [
            (i, row[0], None, *row[1:9], None, row[9], None)
            for i, row in enumerate(rows)
        ]

    def insert(self) -> str:
        start, end = self.choice(self.matures)
        variant = self.contigs["chr1"][
            max(start - 1 + self.randint(-4, 4), 0) : end + self.randint(-4, 4)
        ]
        contig_suffix = self.choice(list(self.contigs.values()))[
            self.randrange(0, 1300, 13) :
        ]
        fragment = contig_suffix[: self.choice([3, 14, 15, 16, 19, 20, 21, 30, 40])]
        bases = self.choice(
            [variant, fragment, fragment, self.choice(self.special_inserts)]
        )
        called_bases = "".join(
            base if base in "ACGT" else self.choice("AN") for base in bases
        )
        return self.miscall(
            self.choice([str, reverse_complement])(called_bases)
        ) + self.rarely("", "T", "TN", "CGT")

    def read(self, run: str) -> list[str]:
        """Return the full-length r1, i1, r2 and r3 segments of one read."""
        cb = self.rarely(
            self.miscall(self.choice(self.barcodes[-5:] + self.barcodes[1:3])),
            "AC" + self.barcodes[0][2:],
        )
        barcode_read = cb + self.rarely(
            self.choice(self.umis), "GGGGGGGG", "ACGTNCGT", "NNNNNNNN"
        )
        index = (
            (self.choice(SHEETS.get(run, SHEETS["plain"]))[2] or "")
            .strip()
            .upper()
            .ljust(8, "A")
        )
        cdna = self.dna(4) + self.insert() + "A" * self.rarely(12, 7, 8) + self.dna(40)
        return [
            barcode_read[:8],
            self.miscall(index, (0, 0, 0, 1, 2, 4)),
            barcode_read[8:],
            cdna[:44],
        ]

    def cluster_reads(self) -> list[tuple]:
        rows = []
        for read_id in range(-3, 1200):
            run = self.choice(["plain"] * 8 + [*SHEETS, "sheetless"])
            columns = []
            for bases in self.read(run):
                bases = self.rarely(
                    bases, "", bases[:3], bases[:-1], bases[:28], bases + "AA"
                )
                columns += [
                    self.rarely(bases, bases, None),
                    self.rarely(self.qualities(len(bases)), None),
                ]
            called_at = START + timedelta(
                hours=self.randint(0, 3), microseconds=self.choice([-1, 0, 1])
            )
            rows.append((read_id, run, self.randint(1, 2), 1101, *columns, called_at))
        return rows

    def basecalls(self) -> list[tuple]:
        rows = []
        valid_tiles = [
            (run, lane, 40, None)
            for run in [*list(RUNS)[:-1], "unlisted"]
            for lane in (1, 3)
        ]
        corrupt_tiles = [
            ("plain", 2, 5, fault)
            for fault in ("missing", "null", "cut", "no filter", "long filter")
        ]
        for tile, (run, lane, n_clusters, fault) in enumerate(
            [
                *valid_tiles,
                *corrupt_tiles,
                ("plain", 1, 0, None),
                ("plain", 4, 200, None),
            ]
        ):
            clusters = ["".join(self.read(run)) for _ in range(n_clusters)]
            files = {
                0: self.randbytes(12)
                + bytes(self.choices([1, 1, 1, 255, 129, 0, 2, 128], k=n_clusters))
            }
            for cycle in range(76):
                calls = [
                    (
                        0
                        if read[cycle] == "N"
                        else self.randint(1, 63) * 4 + "ACGT".index(read[cycle])
                    )
                    for read in clusters
                ]
                files[cycle + 1] = self.randbytes(4) + bytes(calls)
            files |= {
                77: self.choice([b"", b"abc", b"abcd\x01\x03", None]),
                -1: b"stray file",
            }
            corruptions = {
                "null": {9: None},
                "cut": {76: files[76][:-1]},
                "long filter": {0: files[0] + b"\x01"},
            }
            files |= corruptions.get(fault, {})
            files.pop({"missing": 5, "no filter": 0}.get(fault), None)
            rows += [
                (run, lane, 2**40 + tile, i, content, START + timedelta(minutes=i))
                for i, content in files.items()
            ]
        return rows

    def fastq(self) -> list[tuple]:
        files = {
            path: ["@x", "A", "+", "E"]
            for path in [
                "0042/run.log",
                "x_S1_R1_1.fastq.gz",
                "idle2//x_S1_R1_1.fastq.gz",
            ]
        }
        stems = [
            "0042/p/mix_S2_R1_b_S1",
            "0042/q/mix_S2_R1_b_S2",
            "0042/prøve/1e5_S3",
            "0042/Undetermined_S0",
        ]
        for stem in [*stems, "plain/p/s_S1", "0042/a/b/c_S1", "0042/p/_S1"]:
            for _ in range(60):
                name = f"@read:{self.randint(1, 150)}"
                for segment, bases in zip(["R1", "I1", "R2", "R3"], self.read("plain")):
                    bases = self.rarely(bases, bases.lower(), "")
                    header = self.rarely(
                        name + self.choice(["", " ", " 1:N:0 x"]), name[1:], "@"
                    )
                    record = [
                        header,
                        bases,
                        self.rarely("+", "+again", "-"),
                        self.qualities(len(bases) + self.rarely(0, 1)),
                    ]
                    files.setdefault(
                        f"{stem}_{segment}_00{self.randint(1, 2)}.fastq.gz", []
                    ).extend(record)
        rows = [
            (path, line_no, line)
            for path, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]
        return [row for row in rows if self.random() > 0.01]

    def alignments(self) -> list[tuple]:
        rows = []
        for read_id in range(-3, 1500):
            sample = self.choice(["0042"] * 6 + ['pool, "rep\t2"', "prøve", ""])
            cb = self.choice(self.barcodes[:2] * 30 + self.barcodes)
            n_records = (
                self.choice([50, 51])
                if read_id % 300 == 0
                else self.choice([1, 1, 2, 2, 3])
            )
            ur = self.choice(self.umis + [self.dna(8)] * 4)
            batch_no = self.choice([-1, 2, 7])
            region = self.randint(0, 12)
            for hit_no in self.sample(range(-2, 70), n_records):
                locus = (
                    self.choice(["chr1", "chr1", "chr2"]),
                    100 * region + self.choice([1, 23, 24, 45]),
                )
                fields = [self.choice([0, 16, 256, 272]), *locus, "22M", 0, 22]
                if n_records < 50:
                    cigars = [
                        "15M",
                        "16M",
                        "19M",
                        "20M",
                        "3S20M",
                        "9M2I9M1D4M",
                        "8M600N9M",
                        "8M99999999999N9M",
                        None,
                    ]
                    edge_cases = [
                        [4, 20],
                        ["*", "chr\t1", None],
                        [None, 2**40],
                        cigars,
                        [1, 1, 1, 2, None],
                        [None, 20, -5],
                    ]
                    fields = [
                        self.rarely(self.rarely(value, *alts), *alts)
                        for value, alts in zip(fields, edge_cases)
                    ]
                seq = self.rarely(self.insert(), "", None)
                qual = self.rarely(self.qualities(len(seq or "")), "E", None)
                tags = (
                    self.rarely(cb, None, "", "ACGN"),
                    self.rarely(ur, None, "ACGT", "AAAAAAAA", "ACGTNCGT"),
                )
                rows.append(
                    (read_id, hit_no, sample, batch_no, *fields, seq, qual, *tags)
                )
        return [*rows, (2**62, 1, "nothing mapped", 2, 4, *[None] * 9)]

    def catalogues(self) -> list[tuple]:
        rows = []
        for catalogue in ("mirbase", "mirgenedb", "dashr", "gencode", "refseq"):
            lines = [self.catalogue_line(catalogue) for _ in range(220)]
            lines += self.choices(lines, k=20) + [
                "",
                " ",
                "##gff-version 3",
                "#" + lines[0],
                "cut\toff",
                lines[1] + "\t",
            ]
            self.shuffle(lines)
            rows += [
                (catalogue, line_no, line)
                for line_no, line in zip(self.line_numbers(len(lines)), lines)
            ]
        return rows

    def catalogue_line(self, catalogue: str) -> str:
        def random_name(*stems: str) -> str:
            suffix = self.choice("_-.") + self.choice(
                ["1", "2", "3", "5", "01", "0", "1_1", str(BLOCK_SIZE), "9" * 30]
            )
            return self.choice(stems) + self.choice(["", "", suffix])

        feature_types, attributes = {
            "mirbase": (
                ["miRNA_primary_transcript", "miRNA", "miRNA", "other"],
                {
                    "ID": random_name("MI1", "MIMAT1", ""),
                    "Name": random_name("x-mir", "x-miR-1", "x-let-7", "x-let-7-5p"),
                    "Derives_from": "MI1",
                },
            ),
            "mirgenedb": (
                ["pre_miRNA", "miRNA", "miRNA", "other"],
                {
                    "ID": random_name("X_pre", "X_5p*"),
                    "Alias": ",".join(
                        random_name("MI1", "MIMAT1", "a%2Cb")
                        for _ in range(self.randint(1, 3))
                    ),
                },
            ),
            "dashr": (
                ["piRNA", "piRNA", "tRF5", "tRNA", "tRF3", "snoRNA"],
                {
                    "ID": random_name(
                        "piR-piR", "t1-tRF5", "t1", "t1-tRF3", "t2-tRF5-tRF3"
                    ),
                    "ncbiAccession": random_name("DQ", "é"),
                },
            ),
            "refseq": (
                ["gene", "region"],
                {
                    "Dbxref": self.choice(
                        ["GeneID:1,X:2", "X:2,GeneID:1", "GeneID:GeneID:7", ""]
                    ),
                    "gene": self.choice(
                        ["R+1", "5%25%3b%2541", "%C3%A9 %zz 100%", "a=b", "試料\r"]
                    ),
                    "gene_biotype": self.choice(
                        ["rRNA", "rRNA,x", "rrna", "tRNA", "mRNA"]
                    ),
                    self.rarely("no_chromosome", "chromosome"): self.choice(
                        ["1", "1", "X", "Unknown"]
                    ),
                },
            ),
            "gencode": (
                ["gene", "transcript", "exon", "exon", "CDS"],
                {
                    "note": self.choice(['"a; gene_id b, ø"', '""', "bare", 'x"']),
                    "gene_id": self.choice(
                        ['"G1"', '"G2"', "G3", '"MI1"', '"G4"; gene_id "G5"']
                    ),
                    "gene_type": self.choice(
                        ['"lncRNA"'] * 4 + ['"snoRNA"', '"miRNA"', '"TEC"', '"tec"']
                    ),
                    "tag": self.choice(
                        ['"basic"'] * 6
                        + ['"basic"; tag "PAR"', "readthrough_transcript", '"PAR_Y"']
                    ),
                    "transcript_name": ' "PAR"',
                    "exon_id": self.rarely('"E=1"', '"never closed'),
                },
            ),
        }[catalogue]
        separator = " " if catalogue == "gencode" else "="
        attribute_pairs = [
            self.rarely(
                f"{key}{separator}{value}", "", "flag", f"{key} =x", f"x{key}=y"
            )
            for key, value in attributes.items()
        ]
        contigs = ["chr1"] * 9 + [
            "chr01",
            "chr2",
            "chr10",
            "chrX",
            "chrM",
            "chr1_alt",
            "chr" + "9" * 25,
            "Chr1",
            "é",
        ]
        start = self.choice([0, 500, 8150, 2**33]) + self.randint(
            0, 12
        ) * self.choice([1, 30, 900])
        return "\t".join(
            [
                self.choice(
                    ["NC_1", "NC_2", "NW_3", "NW_4"]
                    if catalogue == "refseq"
                    else contigs
                ),
                self.choice([".", "BestRefSeq", "BestRefSeq%2CGnomon"]),
                self.choice(feature_types),
                self.rarely(str(start), f"00{start}", "-1", "1.0", "9" * 19),
                str(
                    start
                    + self.rarely(
                        self.choice([0, 29, 30, 900]), -1, 9000, 3 * 10**6, 10**17
                    )
                ),
                self.choice([".", "1e2", "-.5", "7.", "nan", "1d"]),
                self.choice("++--.?"),
                self.choice(".023"),
                self.choice([";", " ; "]).join(attribute_pairs)
                + self.choice(["", ";", " "]),
            ]
        )

    def reports(self) -> list[tuple]:
        rows = []
        suffixes = [
            "_Summary.csv",
            "_UMIperCellSorted.txt",
            "_Barcodes.stats",
            "_Features.stats",
            "_summary.csv",
            "_Summary.csv.bak",
        ]
        for stem in ["a/0042", "B/0042", "a/x_Summary.csv", "ø", "a/"]:
            for suffix in self.sample(suffixes, 5):
                for line_no in self.line_numbers(12):
                    metric = self.choice(["Reads", " Reads ", "a, b", "a\tb", "", "1"])
                    value = self.choice(
                        ["1", " -2.5e-3 ", "+.5", "nan", "", "1 2", "Infinity", "3\r"]
                    )
                    rows.append(
                        (
                            stem + suffix,
                            line_no,
                            metric + self.choice(",,\t\t ") + value,
                        )
                    )
        return rows
