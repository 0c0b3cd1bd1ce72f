import json

import pytest

from civicprep.sources import paged_service


def _service(total, caps):
    """A transport over made-up records; ``caps`` limits the pages that begin at an offset."""
    def transport(offset, count):
        n = min(count, caps.get(offset, 40), total - offset)
        return json.dumps({"features": [{"id": i} for i in range(offset, offset + n)],
                           "exceededTransferLimit": offset + n < total})
    return transport


@pytest.mark.parametrize("caps", [{}, {80: 15, 95: 1}, {0: 7}])
def test_every_record_is_landed_once(spark, tmp_path, caps):
    pages = paged_service.fetch_pages(spark, "s", _service(301, caps), "landing", str(tmp_path / "pages"), 50, wave=3)
    ids = [f["id"] for r in pages.collect() for f in json.loads(r.body)["features"]]
    assert sorted(ids) == list(range(301))


def test_a_reply_without_features_stops_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="reply without features"):
        paged_service.fetch_pages(spark, "s", lambda offset, count: "{}", "landing", str(tmp_path / "pages"))
