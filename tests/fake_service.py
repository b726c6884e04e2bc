"""A fake REST service mounted on a real HTTP client session. No socket is opened."""

import io
import sys
from functools import partial

import requests
from pyspark import cloudpickle

from landfall import HttpTransport

BASE_URL = "https://api.example.test/v1"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_scripted_transport(script, **settings):
    """Create a transport that returns scripted responses.

    ``script`` maps each path to a sequence of replies. Each is a (status, body[, headers])
    tuple, a callable that returns one, or an exception to raise.
    """
    return HttpTransport(new_session=partial(_session, script), **settings)


def make_logging_reply(log_path, body):
    """Return a callback that appends the request URL to ``log_path`` and responds with 200."""

    def reply(request, timeout):
        with log_path.open("a") as file:
            print(request.url, file=file)
        return 200, body

    return reply


def _session(script):
    session = requests.Session()
    session.mount("https://", _ScriptedAdapter(script))
    return session


class _ScriptedAdapter(requests.adapters.BaseAdapter):
    def __init__(self, script):
        super().__init__()
        self.replies = {
            f"{BASE_URL}/{path}": iter(replies) for path, replies in script.items()
        }

    def send(self, request, timeout=None, **options):
        reply = next(self.replies[request.url])
        if isinstance(reply, Exception):
            raise reply
        status, body, *headers = reply(request, timeout) if callable(reply) else reply
        response = requests.Response()
        response.status_code, response.raw = status, io.BytesIO(body.encode())
        response.headers.update(*headers)
        return response

    def close(self):
        pass
