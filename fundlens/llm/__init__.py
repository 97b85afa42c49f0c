"""Preparing text, pages, chats and vectors for language-model training.

Functions sent to tasks travel with their code, so executors don't need this
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
