import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_tuples
from tillworks.llm.packets import PACKET_SCHEMA, RecordCodec, concat_packets

PRICES = RecordCodec("prices", (np.int64, np.float64, np.bool_))
OTHERS = RecordCodec("others", (np.int32,))


@pytest.mark.parametrize("size", [0, 1, 256, 700])
def test_codec_round_trips_records_and_filters_by_kind(spark, size):
    ids = np.arange(size) - 3
    columns = ids, ids / 7, ids % 2 == 0
    packets = concat_packets(
        PRICES.blocks(*columns), OTHERS.blocks(np.arange(5)), PRICES.pack(4, *columns)
    )
    packets_df = spark.createDataFrame(
        pa.table(packets, names=["bucket", "kind", "columns"]), PACKET_SCHEMA
    )

    decoded_df = PRICES.scan(
        packets_df, lambda *unpacked: unpacked, "id long, price double, even boolean"
    )
    assert sorted(collect_tuples(decoded_df)) == sorted(
        2 * list(zip(*(column.tolist() for column in columns)))
    )
    assert PRICES.count(packets_df) == 2 * size
